SELECT topic, partition_id, msg_offset, ip, region,
    CASE WHEN ip_num IS NULL THEN 'bad_address' WHEN region IS NULL THEN 'no_range' END AS reject_reason
FROM clean_events
