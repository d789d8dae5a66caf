SELECT dt, province, count(*) FILTER (arrival_ts < closes) AS cnt, count(*) FILTER (arrival_ts >= closes) AS late_cnt,
    closes <= (SELECT max(arrival_ts) FROM behavior_log) AS is_closed
FROM (SELECT *, timezone('Asia/Shanghai', dt::TIMESTAMP) + INTERVAL 48 HOURS AS closes FROM raw_orders)
GROUP BY dt, province, closes
