SELECT dt, province, count(*) AS events,
    count(*) FILTER (event_key = 'enterOrderPage') AS page_visits,
    count(*) FILTER (event_key = 'completeOrder') AS orders,
    count(DISTINCT uid) FILTER (uid != '') AS users,
    count(DISTINCT uid) FILTER (uid != '' AND event_key = 'completeOrder') AS payers
FROM (SELECT dt, province, uid, event_key FROM actions UNION ALL SELECT dt, province, uid, event_key FROM clean_events)
GROUP BY ALL
