SELECT topic, partition_id, msg_offset, uid, arrival_ts, arrival_ts + INTERVAL 15 MINUTES AS deadline
FROM clean_events AS v ANTI JOIN members USING (uid)
WHERE event_key = 'enterOrderPage' AND uid != '' AND deadline < (SELECT max(arrival_ts) FROM behavior_log)
  AND NOT EXISTS (FROM clean_events AS o WHERE o.uid = v.uid AND o.event_key = 'completeOrder'
                    AND o.arrival_ts BETWEEN v.arrival_ts AND v.arrival_ts + INTERVAL 15 MINUTES)
