SELECT consumer, topic, partition_id, 'resume' AS start_mode, next_offset AS start_offset, count(msg_offset) AS messages
FROM offset_ledger LEFT JOIN unread USING (consumer, topic, partition_id)
WHERE consumer IN ('orders', 'new_members', 'activity', 'alerts')
GROUP BY ALL
UNION ALL
SELECT consumer, topic, partition_id, 'earliest', min(msg_offset), count(*)
FROM unread ANTI JOIN offset_ledger USING (consumer)
GROUP BY ALL
