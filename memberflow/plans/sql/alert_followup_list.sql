WITH latest AS (
    SELECT *, count(*) FILTER (event_key = 'enterOrderPage') OVER (PARTITION BY uid) AS visits FROM clean_events
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY arrival_ts DESC, topic DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT uid, alerts, coalesce(visits, 0) AS page_visits, arrival_ts AS last_seen, user_name, phone, province
FROM (SELECT uid, count(*) AS alerts FROM unpaid_alerts WHERE uid != '' GROUP BY uid) LEFT JOIN latest USING (uid)
WHERE uid NOT IN (FROM members) AND uid NOT IN (SELECT uid FROM clean_events WHERE event_key = 'completeOrder')
