WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT uid, window_end, count(*) AS cnt FROM windowed_visits ANTI JOIN members USING (uid)
    WHERE uid != '' GROUP BY ALL HAVING cnt >= 3
),
sent AS (
    SELECT uid, min(window_end) AS window_end, 1::BIGINT AS notice_no FROM alerts GROUP BY uid
    UNION ALL
    SELECT uid, min(alerts.window_end), notice_no + 1 FROM sent JOIN alerts USING (uid)
    WHERE alerts.window_end >= sent.window_end + INTERVAL 3600 SECONDS GROUP BY uid, notice_no
)
SELECT * FROM alerts NATURAL JOIN sent
