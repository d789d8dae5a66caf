SELECT uid, count(*) FILTER (is_old) AS rows_before, count(*) AS rows_after
FROM (SELECT uid, true AS is_old FROM unpaid_alerts
      UNION ALL
      SELECT uid, false FROM windowed_visits ANTI JOIN members USING (uid)
      GROUP BY uid, record, window_start HAVING count(*) >= 3)
GROUP BY uid
