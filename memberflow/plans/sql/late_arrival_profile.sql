SELECT *, sum(events) OVER (PARTITION BY arrival_dt ORDER BY days_late)
        / sum(events) OVER (PARTITION BY arrival_dt) AS cumulative_share
FROM (SELECT arrival_dt, (arrival_dt - dt)::INT AS days_late,
          count(*) AS events, count(*) FILTER (event_key = 'completeOrder') AS orders
      FROM clean_events GROUP BY ALL)
