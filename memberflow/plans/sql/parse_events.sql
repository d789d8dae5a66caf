SELECT topic, partition_id, msg_offset, uid, user_name, gender, level, is_vip, os, channel, net_config, ip, phone,
    video_id, video_length, start_video_time, end_video_time, version, event_key, event_time, reject_reason
FROM messages WHERE field_count = 17
