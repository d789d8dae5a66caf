WITH peaks AS (
    SELECT uid, window_start, count(*) AS peak FROM windowed_visits WHERE uid != '' GROUP BY uid, window_start
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY peak DESC, window_start) = 1
)
SELECT peak, peak >= 3 AS would_alert, count(*) AS users, count(*) FILTER (paid) AS converted, converted / users AS rate
FROM (SELECT peak, EXISTS (FROM clean_events AS e
                           WHERE e.uid = peaks.uid AND event_key = 'completeOrder'
                             AND arrival_ts >= window_start AND arrival_ts < window_start + INTERVAL 24 HOURS) AS paid
      FROM peaks)
GROUP BY peak
