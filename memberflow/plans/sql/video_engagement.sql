SELECT video_id, coalesce(uid IN (FROM members), false) AS is_member, count(*) AS views,
    count(DISTINCT uid) FILTER (uid != '') AS viewers, count(duration) AS timed_views,
    coalesce(sum(duration), 0)::BIGINT AS watch_seconds, avg((duration = video_length)::INT) AS completion_rate
FROM (SELECT *, CASE WHEN video_length > 0 AND 0 < start_video_time AND start_video_time <= end_video_time
                          AND end_video_time <= 4102444799
                     THEN least(end_video_time - start_video_time, video_length) END AS duration
      FROM actions WHERE event_key = 'watchVideo' AND video_id IS NOT NULL)
GROUP BY 1, 2
