WITH marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER w OR is_vip IS DISTINCT FROM lag(is_vip) OVER w AS changed
    FROM actions WHERE uid != '' AND level IS NOT NULL AND is_vip IS NOT NULL
    WINDOW w AS (PARTITION BY uid ORDER BY event_time, action_id)
)
SELECT uid, period_no, level, is_vip, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY uid ORDER BY period_no) AS valid_to, count(*) AS actions
FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY uid ORDER BY event_time, action_id) AS period_no
      FROM marked)
GROUP BY uid, period_no, level, is_vip
