SELECT grouping(dt, province, channel, os)::INT AS rolled_up, dt, province, channel, os,
    count(*) AS orders, count(DISTINCT uid) FILTER (uid != '') AS payers
FROM (SELECT uid, dt, province, coalesce(channel, '') AS channel, coalesce(os, '') AS os
      FROM actions WHERE event_key = 'completeOrder')
GROUP BY CUBE (dt, province, channel, os) HAVING count(*) > 0
