SELECT uid, user_name, phone, level, os, province, min(event_time) OVER w AS first_time, event_time AS last_time,
    count(*) OVER w AS events, count(*) FILTER (event_key = 'completeOrder') OVER w AS orders
FROM clean_events WHERE uid != '' WINDOW w AS (PARTITION BY uid)
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY event_time DESC, topic DESC, partition_id DESC, msg_offset DESC) = 1
