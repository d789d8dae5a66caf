SELECT uid, min(joined_at) AS joined_at, false AS is_new FROM vip_users WHERE uid != '' GROUP BY uid
UNION ALL
SELECT uid, to_timestamp(min(event_time)), true FROM clean_events ANTI JOIN members USING (uid)
WHERE event_key = 'completeOrder' AND uid != '' GROUP BY uid
