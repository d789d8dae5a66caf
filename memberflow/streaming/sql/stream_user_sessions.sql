WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) > 1800 AS opens
    FROM clean_events WHERE uid != ''
)
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    count(*) FILTER (event_key = 'enterOrderPage') AS page_visits,
    count(*) FILTER (event_key = 'completeOrder') AS orders
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY event_time) AS session FROM marked)
GROUP BY uid, session
