SELECT topic, partition_id, msg_offset, uid, phone FROM messages WHERE field_count = 17
