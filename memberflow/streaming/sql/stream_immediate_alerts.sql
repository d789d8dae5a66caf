SELECT topic, partition_id, msg_offset, uid, arrival_ts,
    arrival_ts < TIMESTAMPTZ '2024-05-05 03:57:15+00' AS seen_in_silence
FROM clean_events NATURAL JOIN unread ANTI JOIN members USING (uid)
WHERE consumer = 'alerts' AND event_key = 'enterOrderPage'
QUALIFY row_number() OVER (PARTITION BY record, batch_id ORDER BY arrival_ts, topic, partition_id, msg_offset)
    + count(*) OVER (PARTITION BY record ORDER BY batch_id RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
