SELECT uid, window_start, window_end, count(*) AS cnt FROM windowed_visits
GROUP BY uid, record, window_start, window_end HAVING cnt >= 3
