SELECT 'total' AS kind, dt, province, count(*) AS cnt
FROM raw_orders NATURAL JOIN unread WHERE consumer = 'orders' GROUP BY ALL
UNION ALL BY NAME
SELECT 'offset' AS kind, topic, partition_id, max(coalesce(msg_offset + 1, next_offset)) AS next_offset
FROM offset_ledger NATURAL FULL JOIN unread WHERE consumer = 'orders' GROUP BY ALL
