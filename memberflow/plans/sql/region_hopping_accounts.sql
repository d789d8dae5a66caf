SELECT uid, count(*) FILTER (hop) AS hops, min(event_time) FILTER (hop) AS first_hop_time,
    count(DISTINCT region) AS regions, uid IN (FROM members) AS is_member
FROM (SELECT *, region != lag(region) OVER w AND event_time - lag(event_time) OVER w <= 600 AS hop
      FROM actions WHERE uid != '' AND region != ''
      WINDOW w AS (PARTITION BY uid ORDER BY event_time, action_id))
GROUP BY uid HAVING hops > 0
