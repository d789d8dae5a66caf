SELECT 'orders' AS job, dt, province, count(*) AS cnt FROM raw_orders GROUP BY ALL
UNION ALL
SELECT 'activity', dt, province, count(*) FROM clean_events GROUP BY ALL
UNION ALL
SELECT 'new_members', dt, province, count(*)
FROM (SELECT * FROM clean_events WHERE event_key = 'completeOrder'
      QUALIFY row_number() OVER (PARTITION BY batch_id, uid ORDER BY topic, partition_id, msg_offset) = 1)
GROUP BY ALL
