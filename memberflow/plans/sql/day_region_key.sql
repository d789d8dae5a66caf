SELECT strftime(dt, '%Y-%m-%d') || '_' || province AS day_region, count(*) AS cnt FROM raw_orders GROUP BY ALL
