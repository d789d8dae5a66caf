SELECT dt, coalesce(version, '') AS version, count(*) AS actions,
    count(*) FILTER (is_vip = 1 AND NOT was_member) AS false_claims,
    count(*) FILTER (is_vip = 0 AND was_member) AS missed_members,
    count(*) FILTER (coalesce(is_vip, -1) NOT IN (0, 1)) AS unreadable
FROM (SELECT *, EXISTS (FROM vip_users AS v
                        WHERE v.uid = a.uid AND (joined_at IS NULL OR joined_at <= to_timestamp(event_time))
                       ) AS was_member
      FROM actions AS a WHERE uid != '')
GROUP BY ALL
