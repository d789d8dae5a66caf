WITH marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > 1800, true) AS opens, lag(event_key) OVER w AS key_before
    FROM actions WHERE uid != '' AND event_key != ''
    WINDOW w AS (PARTITION BY uid ORDER BY event_time, action_id)
),
steps AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uid ORDER BY event_time, action_id) AS session
    FROM marked WHERE opens OR event_key != key_before
)
SELECT path, count(*) AS occurrences, count(DISTINCT uid) AS users
FROM (SELECT uid, event_key, concat_ws('>', lag(event_key, 3) OVER w, lag(event_key, 2) OVER w,
                                       lag(event_key) OVER w, event_key) AS path
      FROM steps WINDOW w AS (PARTITION BY uid, session ORDER BY event_time, action_id))
WHERE event_key = 'completeOrder' GROUP BY path
