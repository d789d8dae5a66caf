SELECT topic, partition_id, lag(msg_offset) OVER w + 1 AS from_offset, msg_offset AS until_offset,
    until_offset - from_offset AS missing, lag(arrival_ts) OVER w AS before_ts, arrival_ts AS after_ts
FROM behavior_log
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
