SELECT dt, province, count(*) AS cnt FROM raw_orders GROUP BY ALL
