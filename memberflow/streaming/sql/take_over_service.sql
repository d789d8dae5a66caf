WITH counted AS (
    SELECT 'orders' AS consumer, dt, province, cnt FROM region_totals
    UNION ALL SELECT consumer, dt, province, 1 FROM raw_orders NATURAL JOIN unread WHERE consumer = 'orders'
    UNION ALL SELECT consumer, dt, province, 1 FROM clean_events NATURAL JOIN unread WHERE consumer = 'activity'
    UNION ALL (SELECT consumer, dt, province, 1 FROM clean_events NATURAL JOIN unread
               WHERE consumer = 'new_members' AND event_key = 'completeOrder'
               QUALIFY row_number() OVER (PARTITION BY batch_id, uid ORDER BY topic, partition_id, msg_offset) = 1)
),
alerts AS (
    SELECT uid FROM unpaid_alerts
    UNION ALL SELECT uid FROM windowed_visits NATURAL JOIN unread ANTI JOIN members USING (uid)
              WHERE consumer = 'alerts' GROUP BY uid, record, window_start HAVING count(*) >= 3
)
SELECT kind, consumer, dt, province, uid, topic, partition_id, cnt, next_offset
FROM (SELECT 'total' AS kind, consumer, dt, province, sum(cnt)::BIGINT AS cnt FROM counted GROUP BY ALL
      UNION ALL BY NAME
      SELECT 'alert' AS kind, 'alerts' AS consumer, uid, count(*) AS cnt FROM alerts GROUP BY ALL
      UNION ALL BY NAME
      SELECT 'offset' AS kind, consumer, topic, partition_id, max(coalesce(msg_offset + 1, next_offset)) AS next_offset
      FROM offset_ledger NATURAL FULL JOIN unread
      WHERE consumer IN ('orders', 'new_members', 'activity', 'alerts') GROUP BY ALL)
