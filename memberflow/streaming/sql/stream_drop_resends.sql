SELECT topic, partition_id, msg_offset, arrival_ts FROM behavior_log WHERE payload IS NOT NULL
WINDOW copies AS (PARTITION BY payload ORDER BY arrival_ts, topic, partition_id, msg_offset)
QUALIFY coalesce(arrival_ts > lag(arrival_ts) OVER copies + INTERVAL 600 SECONDS, true)
