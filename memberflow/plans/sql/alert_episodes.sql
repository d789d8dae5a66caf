WITH alerts AS (
    SELECT uid, window_start, window_end FROM windowed_visits ANTI JOIN members USING (uid)
    GROUP BY uid, window_start, window_end HAVING count(*) >= 3
),
marked AS (SELECT *, window_start > lag(window_end) OVER (PARTITION BY uid ORDER BY window_start) AS apart FROM alerts),
episodes AS (
    SELECT uid, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts
    FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY uid ORDER BY window_start) AS episode FROM marked)
    GROUP BY uid, episode
)
SELECT uid, episode_start, episode_end, alerts, count(*) AS visits
FROM episodes JOIN clean_events USING (uid)
WHERE event_key = 'enterOrderPage' AND arrival_ts >= episode_start AND arrival_ts < episode_end
GROUP BY ALL
