SELECT *, (sum(added) OVER (PARTITION BY dt, province ORDER BY batch_id))::BIGINT AS cnt
FROM (SELECT batch_id, dt, province, count(*) AS added FROM raw_orders GROUP BY ALL)
