SELECT dt, province, cnt AS stored_cnt, log_cnt,
    CASE WHEN cnt IS NULL THEN 'not_stored' WHEN log_cnt IS NULL THEN 'not_in_log'
         WHEN cnt = log_cnt THEN 'equal' ELSE 'different' END AS status
FROM (SELECT dt, province, count(*) AS log_cnt FROM raw_orders GROUP BY ALL)
FULL JOIN region_totals USING (dt, province)
WHERE dt BETWEEN (SELECT min(arrival_dt) FROM messages) AND (SELECT max(arrival_dt) FROM messages)
