SELECT topic, partition_id, msg_offset, uid, user_name, len(string_split(f[2], chr(10)))::INT - 1 AS line_feeds
FROM messages WHERE field_count = 17
