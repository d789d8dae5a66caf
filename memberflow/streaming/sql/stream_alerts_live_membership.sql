SELECT * FROM (SELECT uid, window_start, window_end, count(*) AS cnt FROM windowed_visits GROUP BY ALL) AS w
WHERE cnt >= 3
  AND NOT EXISTS (FROM vip_users AS v WHERE v.uid = w.uid AND (joined_at IS NULL OR joined_at <= window_end))
