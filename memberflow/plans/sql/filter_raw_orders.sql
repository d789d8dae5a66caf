SELECT topic, partition_id, msg_offset, arrival_ts, uid, ip, event_time, reject_reason FROM raw_orders
