WITH starts AS (
    SELECT uid, coalesce(channel, '') AS first_channel, event_time AS started FROM actions
    WHERE uid != '' AND event_key = 'enterOrderPage'
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY event_time, action_id) = 1
),
waits AS (
    SELECT first_channel AS channel,
        min(event_time) FILTER (event_key = 'completeOrder' AND event_time >= started) AS paid_at,
        (coalesce(paid_at, max(event_time)) - started) // 3600 AS hours
    FROM starts JOIN actions USING (uid) GROUP BY uid, first_channel, started
)
SELECT *, 1 - product(1 - paid / waiting) OVER (PARTITION BY channel ORDER BY hours) AS paid_share
FROM (SELECT channel, hours, (sum(count(*)) OVER (PARTITION BY channel ORDER BY hours DESC))::BIGINT AS waiting,
          count(paid_at) AS paid, count(*) - count(paid_at) AS unpaid
      FROM waits GROUP BY channel, hours)
