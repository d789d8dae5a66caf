SELECT topic, partition_id, msg_offset, field_count, coalesce(rtrim(line, chr(9)), '') AS line FROM messages
