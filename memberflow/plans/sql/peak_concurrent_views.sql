WITH played AS (
    SELECT * FROM actions WHERE event_key = 'watchVideo' AND video_id IS NOT NULL
        AND 0 < start_video_time AND start_video_time < end_video_time AND end_video_time <= 4102444799
),
levels AS (
    SELECT province, moment, (sum(sum(change)) OVER w)::BIGINT AS playing, lead(moment) OVER w - moment AS lasts
    FROM (SELECT province, start_video_time AS moment, 1 AS change FROM played
          UNION ALL SELECT province, end_video_time, -1 FROM played)
    GROUP BY province, moment WINDOW w AS (PARTITION BY province ORDER BY moment)
)
SELECT province, max(playing) AS peak_views, first(moment ORDER BY playing DESC, moment) AS peak_time,
    (sum(lasts) FILTER (playing > 0))::BIGINT AS busy_seconds
FROM levels GROUP BY province
