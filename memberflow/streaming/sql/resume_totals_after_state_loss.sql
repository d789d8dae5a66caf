SELECT dt, province, sum(cnt)::BIGINT AS cnt
FROM (SELECT dt, province, cnt FROM region_totals
      UNION ALL SELECT dt, province, 1 FROM raw_orders NATURAL JOIN unread WHERE consumer = 'orders')
GROUP BY ALL
