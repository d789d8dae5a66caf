SELECT topic, partition_id, msg_offset, event_time, dt, arrival_dt FROM clean_events
