SELECT to_timestamp((batch_id - back) * 5) AS window_start, to_timestamp((batch_id - back) * 5 + 20) AS window_end,
    count(*) AS events, count(*) FILTER (event_key = 'completeOrder') AS orders
FROM clean_events, range(4) AS slides(back) GROUP BY ALL
