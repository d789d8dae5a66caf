SELECT topic, partition_id, msg_offset, arrival_ts, line, field_count
FROM messages JOIN offset_ledger USING (topic, partition_id)
WHERE consumer = 'orders' AND msg_offset >= next_offset
