SELECT batch_id, topic, partition_id,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS messages
FROM messages GROUP BY ALL
