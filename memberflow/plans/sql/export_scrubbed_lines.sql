SELECT * FROM (
    SELECT dt, array_to_string([uid, user_name] || f[3:9] || [phone] || f[11:17], chr(9)) AS line FROM clean_events
)
WHERE NOT contains(line, chr(10))
