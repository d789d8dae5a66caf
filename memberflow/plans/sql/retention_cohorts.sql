WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT uid, date_trunc('week', min(dt))::DATE AS cohort_week FROM actions
          WHERE uid != '' AND event_key = 'completeOrder' GROUP BY uid)
)
SELECT cohort_week, ((dt - cohort_week) // 7)::INT AS week_no, cohort_size, count(DISTINCT uid) AS active_users,
    count(DISTINCT uid) FILTER (event_key = 'completeOrder') AS paying_users, active_users / cohort_size AS retention
FROM actions JOIN cohorts USING (uid) WHERE dt >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
