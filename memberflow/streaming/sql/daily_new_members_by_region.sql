SELECT dt, province, count(*) AS cnt
FROM (SELECT * FROM clean_events NATURAL JOIN unread WHERE consumer = 'new_members' AND event_key = 'completeOrder'
      QUALIFY row_number() OVER (PARTITION BY batch_id, uid ORDER BY topic, partition_id, msg_offset) = 1)
GROUP BY ALL
