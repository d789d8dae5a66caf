SELECT dt, province, coalesce(fresh, cnt) AS cnt
FROM (SELECT dt, province, count(*) AS fresh FROM raw_orders GROUP BY ALL)
FULL JOIN region_totals USING (dt, province)
