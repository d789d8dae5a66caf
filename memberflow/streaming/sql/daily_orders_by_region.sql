SELECT dt, province, count(*) AS cnt FROM raw_orders NATURAL JOIN unread JOIN day_ages USING (dt)
WHERE consumer = 'orders' AND age_ms >= 48 * 3600000 GROUP BY ALL
