SELECT consumer, topic, partition_id, next_offset,
    count(*) FILTER (msg_offset >= next_offset) AS unread,
    min(arrival_ts) FILTER (msg_offset >= next_offset) AS oldest_unread_ts,
    CASE WHEN count(msg_offset) = 0 THEN 'no_messages'
         WHEN next_offset < min(msg_offset) THEN 'expired'
         WHEN next_offset > max(msg_offset) + 1 THEN 'ahead'
         WHEN next_offset > max(msg_offset) THEN 'caught_up'
         ELSE 'behind'
    END AS status
FROM offset_ledger LEFT JOIN behavior_log USING (topic, partition_id)
GROUP BY consumer, topic, partition_id, next_offset
