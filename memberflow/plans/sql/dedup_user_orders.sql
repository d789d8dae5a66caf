SELECT batch_id, uid, topic, partition_id, msg_offset, event_time,
    count(*) OVER (PARTITION BY batch_id, uid) - 1 AS dropped
FROM clean_events WHERE event_key = 'completeOrder'
QUALIFY row_number() OVER (PARTITION BY batch_id, uid ORDER BY topic, partition_id, msg_offset) = 1
