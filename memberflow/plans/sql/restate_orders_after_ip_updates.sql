SELECT dt, old_province, new_province, count(*) AS orders
FROM (SELECT action_id, dt, province AS old_province, arg_max(u.region, update_id) AS new_province
      FROM actions JOIN ip_range_updates AS u ON ip_num >= ip_start AND ip_num <= ip_end
      WHERE event_key = 'completeOrder' AND u.region IS NOT NULL AND ip_start >= 0 AND ip_end <= 4294967295
      GROUP BY ALL)
WHERE old_province != new_province GROUP BY ALL
