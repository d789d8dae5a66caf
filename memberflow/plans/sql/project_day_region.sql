SELECT topic, partition_id, msg_offset, dt, province FROM raw_orders
