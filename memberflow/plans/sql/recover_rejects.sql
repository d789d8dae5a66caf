WITH trimmed AS (
    SELECT topic, partition_id, msg_offset, reject_reason,
        string_split(rtrim(line, ' ' || chr(9) || chr(13) || chr(10)), chr(9)) AS g,
        list_transform([g[4], g[5], g[11], g[12], g[13], g[14], regexp_replace(g[17], '^ *([0-9]{10})[0-9]{3}$', '\1')],
                       lambda x: nullif(regexp_extract(x, '^ *([+-]?[0-9]+) *$', 1), '')) AS n
    FROM messages WHERE reject_reason IS NOT NULL
),
judged AS (
    SELECT *, try_cast(string_split(g[9], '.') AS SMALLINT[])::BIGINT[] AS o,
        if(regexp_full_match(g[9], '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(o) <= 255,
           ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS address,
        CASE WHEN len(g) IS DISTINCT FROM 17 THEN 'field_count'
             WHEN list_count(try_cast(n[:4] AS INT[])) = 4 AND list_count(try_cast(n AS BIGINT[])) = 7
                  AND try_cast(n[7] AS BIGINT) BETWEEN 0 AND 4102444799 THEN NULL
             ELSE 'bad_number'
        END AS remaining_reason
    FROM trimmed
)
SELECT topic, partition_id, msg_offset, reject_reason, remaining_reason FROM judged WHERE remaining_reason IS NOT NULL
UNION ALL BY NAME
SELECT topic, partition_id, msg_offset, reject_reason, g[1] AS uid,
    if(length(g[10]) >= 7, g[10][:3] || 'xxxx' || g[10][8:], '') AS phone, g[16] AS event_key,
    try_cast(n[7] AS BIGINT) AS event_time, timezone('Asia/Shanghai', to_timestamp(event_time))::DATE AS dt,
    coalesce(region, '未知') AS province
FROM judged LEFT JOIN ip_ranges ON address >= ip_start AND address <= ip_end WHERE remaining_reason IS NULL
