SELECT format('{}.{}.{}.0/24', ip_num // 16777216, ip_num // 65536 % 256, ip_num // 256 % 256) AS network,
    count(*) AS events, count(*) FILTER (event_key = 'completeOrder') AS orders,
    count(DISTINCT ip_num) AS addresses, count(DISTINCT uid) FILTER (uid != '') AS users
FROM clean_events WHERE ip_num IS NOT NULL AND region IS NULL GROUP BY ALL
