WITH paid AS (SELECT * FROM actions WHERE event_key = 'completeOrder' AND uid != '')
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY payers DESC, province))::INT AS place,
    province, payers, payers / day_payers AS share
FROM (SELECT dt, province, count(DISTINCT uid) AS payers FROM paid GROUP BY ALL)
JOIN (SELECT dt, count(DISTINCT uid) AS day_payers FROM paid GROUP BY ALL) USING (dt)
QUALIFY place <= 5
