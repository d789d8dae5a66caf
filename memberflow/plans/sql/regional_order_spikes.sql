WITH paid AS (SELECT dt AS paid_on, province FROM actions WHERE event_key = 'completeOrder'),
days AS (SELECT DISTINCT paid_on + ahead::INT AS dt, province FROM paid, range(8) AS week(ahead))
SELECT *, orders / nullif(prior_orders / 7, 0) AS ratio,
    CASE WHEN prior_orders < 7 THEN 'too_few' WHEN 7 * orders >= 2 * prior_orders THEN 'surge'
         WHEN 14 * orders <= prior_orders THEN 'drop' ELSE 'steady' END AS trend
FROM (SELECT dt, province, count(*) FILTER (paid_on = dt) AS orders,
          count(*) FILTER (dt - paid_on BETWEEN 1 AND 7) AS prior_orders
      FROM days JOIN paid USING (province) GROUP BY ALL)
