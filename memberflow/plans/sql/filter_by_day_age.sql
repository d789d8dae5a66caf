SELECT dt, province, count(*) AS cnt FROM raw_orders JOIN day_ages USING (dt)
WHERE age_ms >= 48 * 3600000 GROUP BY ALL
