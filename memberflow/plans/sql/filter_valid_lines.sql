SELECT topic, partition_id, msg_offset, line FROM messages WHERE field_count = 17
