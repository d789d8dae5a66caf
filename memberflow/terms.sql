-- The terms that the jobs' SQL definitions share.
WITH
-- A payload as text. One that is not valid UTF-8 is cut into characters, cut characters and stray
-- bytes, and each piece that does not decode becomes U+FFFD.
lines AS (
    SELECT *, coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: if(regexp_full_match(piece, '[0-7].|[CD]...|E.....|F.......'),
                         decode(unhex(piece), 'ignore'), chr(65533))), '')) AS line
    FROM behavior_log
),
split AS (
    SELECT *, if(rtrim(line, chr(9)) != '', string_split(rtrim(line, chr(9)), chr(9)), []) AS f FROM lines
),
typed AS (
    SELECT topic, partition_id, msg_offset, arrival_ts, line, f,
        epoch_us(arrival_ts) // 5000000 AS batch_id,
        timezone('Asia/Shanghai', arrival_ts)::DATE AS arrival_dt,
        len(f)::INT AS field_count,
        f[1] AS uid, replace(f[2], chr(10), '') AS user_name, f[3] AS gender,
        try_cast(n[4] AS INT) AS level, try_cast(n[5] AS INT) AS is_vip,
        f[6] AS os, f[7] AS channel, f[8] AS net_config, f[9] AS ip,
        CASE WHEN f[10] = '' THEN '' WHEN length(f[10]) >= 7 THEN f[10][:3] || 'xxxx' || f[10][8:] END AS phone,
        try_cast(n[11] AS INT) AS video_id, try_cast(n[12] AS INT) AS video_length,
        try_cast(n[13] AS BIGINT) AS start_video_time, try_cast(n[14] AS BIGINT) AS end_video_time,
        f[15] AS version, f[16] AS event_key,
        if(try_cast(n[17] AS BIGINT) BETWEEN 0 AND 4102444799, try_cast(n[17] AS BIGINT), NULL) AS event_time
    FROM (SELECT *, list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?[0-9]+'), x, NULL)) AS n FROM split)
),
-- Every ip that occurs, with its number and the region of the range that covers it.
ip_numbers AS (
    SELECT ip, if(regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(o) <= 255,
                  ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS ip_num
    FROM (SELECT ip, try_cast(string_split(ip, '.') AS SMALLINT[])::BIGINT[] AS o
          FROM (SELECT ip FROM typed UNION SELECT ip FROM user_actions))
),
places AS (
    SELECT ip, ip_num, region, coalesce(region, '未知') AS province
    FROM ip_numbers LEFT JOIN ip_ranges ON ip_num >= ip_start AND ip_num <= ip_end
),
messages AS (
    SELECT typed.*, ip_num, region, province,
        timezone('Asia/Shanghai', to_timestamp(event_time))::DATE AS dt,
        CASE WHEN field_count != 17 THEN NULL
             WHEN phone IS NULL THEN 'phone'
             WHEN level IS NULL THEN 'level'
             WHEN is_vip IS NULL THEN 'is_vip'
             WHEN video_id IS NULL THEN 'video_id'
             WHEN video_length IS NULL THEN 'video_length'
             WHEN start_video_time IS NULL THEN 'start_video_time'
             WHEN end_video_time IS NULL THEN 'end_video_time'
             WHEN event_time IS NULL THEN 'event_time'
        END AS bad_field,
        CASE WHEN field_count != 17 THEN 'field_count'
             WHEN bad_field = 'phone' THEN 'short_phone'
             WHEN bad_field IS NOT NULL THEN 'bad_number'
        END AS reject_reason
    FROM typed JOIN places ON typed.ip IS NOT DISTINCT FROM places.ip
),
clean_events AS (
    SELECT *, (uid, user_name, gender, level, is_vip, os, channel, net_config, ip, phone, video_id, video_length,
               start_video_time, end_video_time, version, event_key, event_time) AS record
    FROM messages WHERE reject_reason IS NULL
),
raw_orders AS (
    SELECT * FROM messages WHERE field_count = 17 AND event_key = 'completeOrder' AND event_time IS NOT NULL
),
-- Each page visit once for each of the four windows that hold it.
windowed_visits AS (
    SELECT clean_events.*,
        to_timestamp((batch_id - back) * 5) AS window_start, to_timestamp((batch_id - back) * 5 + 20) AS window_end
    FROM clean_events, range(4) AS slides(back) WHERE event_key = 'enterOrderPage'
),
-- The positions that each job has yet to read.
unread AS (
    SELECT consumer, topic, partition_id, msg_offset
    FROM behavior_log JOIN offset_ledger USING (topic, partition_id)
    WHERE msg_offset >= next_offset AND consumer IN ('orders', 'new_members', 'activity', 'alerts')
    UNION ALL
    SELECT consumer, topic, partition_id, msg_offset
    FROM behavior_log, unnest(['orders', 'new_members', 'activity', 'alerts']) AS jobs(consumer)
    WHERE topic IN ('app_log', 'web_log') AND consumer NOT IN (SELECT consumer FROM offset_ledger)
),
-- How long before the log's last arrival each day with an order began.
day_ages AS (
    SELECT DISTINCT dt, (SELECT epoch_us(max(arrival_ts)) // 1000 FROM behavior_log)
        - epoch_ms(timezone('Asia/Shanghai', dt::TIMESTAMP)) AS age_ms
    FROM raw_orders
),
actions AS (
    SELECT a.*, ip_num, region, province, timezone('Asia/Shanghai', to_timestamp(event_time))::DATE AS dt
    FROM (SELECT DISTINCT * FROM user_actions WHERE event_time BETWEEN 0 AND 4102444799) AS a
    JOIN places ON a.ip IS NOT DISTINCT FROM places.ip
),
members AS (SELECT DISTINCT uid FROM vip_users WHERE uid IS NOT NULL)
