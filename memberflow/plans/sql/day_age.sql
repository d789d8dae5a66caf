SELECT dt, province, count(*) AS cnt, age_ms FROM raw_orders JOIN day_ages USING (dt) GROUP BY ALL
