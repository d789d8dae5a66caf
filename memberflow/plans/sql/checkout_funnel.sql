SELECT dt, coalesce(channel, '') AS channel, count(DISTINCT uid) AS active_users,
    count(DISTINCT uid) FILTER (event_key = 'enterOrderPage') AS page_users,
    count(DISTINCT uid) FILTER (event_key = 'enterOrderPage' AND paid) AS paid_users,
    paid_users / nullif(page_users, 0) AS conversion
FROM (SELECT *, EXISTS (FROM actions AS o WHERE o.uid = a.uid AND o.event_key = 'completeOrder'
                          AND o.event_time BETWEEN a.event_time AND a.event_time + 1800) AS paid
      FROM actions AS a WHERE uid != '')
GROUP BY 1, 2
