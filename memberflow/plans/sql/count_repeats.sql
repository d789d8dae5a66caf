SELECT uid, event_key, event_time, version,
    count(*) AS cnt, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM clean_events GROUP BY record, uid, event_key, event_time, version HAVING cnt >= 3
