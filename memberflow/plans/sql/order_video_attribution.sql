SELECT o.action_id, o.uid, o.event_time, first(v.video_id ORDER BY v.event_time DESC, v.action_id DESC) AS video_id,
    o.event_time - max(v.event_time) AS seconds_before, count(v.action_id) AS views
FROM (FROM actions WHERE event_key = 'completeOrder' AND uid != '') AS o
LEFT JOIN (FROM actions WHERE event_key = 'watchVideo' AND video_id IS NOT NULL) AS v
    ON v.uid = o.uid AND v.event_time <= o.event_time AND v.event_time >= o.event_time - 86400
GROUP BY o.action_id, o.uid, o.event_time
