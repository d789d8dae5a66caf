SELECT topic, partition_id, msg_offset, reject_reason, field_count, bad_field
FROM messages WHERE reject_reason IS NOT NULL
