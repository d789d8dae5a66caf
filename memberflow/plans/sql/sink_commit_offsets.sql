SELECT consumer, topic, partition_id, max(next_offset) AS next_offset
FROM (SELECT consumer, topic, partition_id, next_offset FROM offset_ledger
      UNION ALL SELECT 'orders', topic, partition_id, msg_offset + 1 FROM behavior_log)
GROUP BY ALL
