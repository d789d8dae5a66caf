SELECT uid, window_start, window_end, count(*) AS cnt
FROM windowed_visits NATURAL JOIN unread ANTI JOIN members USING (uid) WHERE consumer = 'alerts'
GROUP BY uid, record, window_start, window_end HAVING cnt >= 3
