WITH midnights AS (
    SELECT unnest(generate_series(min(arrival_dt) + 1, max(arrival_dt) + 2, INTERVAL 1 DAY))::DATE AS as_of FROM messages
)
SELECT as_of, dt, province, count(*) AS cnt, count(*) FILTER (arrival_dt = as_of - 1) AS added,
    if(epoch(timezone('Asia/Shanghai', as_of::TIMESTAMP)) - epoch(timezone('Asia/Shanghai', dt::TIMESTAMP)) >= 48 * 3600,
       'aged', 'recent') AS status
FROM raw_orders NATURAL JOIN unread JOIN midnights ON arrival_dt < as_of
WHERE consumer = 'orders' GROUP BY as_of, dt, province
