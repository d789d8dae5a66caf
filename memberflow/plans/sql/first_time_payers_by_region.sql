WITH first_orders AS (
    SELECT dt, province
    FROM (SELECT uid, event_key, event_time, dt, province, action_id FROM actions
          UNION ALL BY NAME
          SELECT uid, event_key, event_time, dt, province, topic, partition_id, msg_offset FROM clean_events)
    WHERE event_key = 'completeOrder' AND uid != ''
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY event_time, action_id NULLS LAST, topic, partition_id, msg_offset) = 1
)
SELECT *, (sum(new_payers) OVER (PARTITION BY province ORDER BY dt))::BIGINT AS total_payers
FROM (SELECT dt, province, count(*) AS new_payers FROM first_orders GROUP BY ALL)
