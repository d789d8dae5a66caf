SELECT to_timestamp(batch_id // 720 * 3600) AS hour_start, topic, count(*) AS messages,
    count(*) FILTER (reject_reason = 'field_count') AS bad_field_count,
    count(*) FILTER (reject_reason = 'short_phone') AS short_phone,
    count(*) FILTER (reject_reason = 'bad_number') AS bad_number,
    count(*) FILTER (reject_reason IS NULL) AS clean,
    count(*) FILTER (reject_reason IS NULL AND region IS NULL) AS geo_misses,
    count(reject_reason) * 10 > count(*) AS alarm
FROM messages GROUP BY ALL
