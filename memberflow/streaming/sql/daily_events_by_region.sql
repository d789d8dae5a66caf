SELECT dt, province, count(*) AS cnt FROM clean_events NATURAL JOIN unread WHERE consumer = 'activity' GROUP BY ALL
