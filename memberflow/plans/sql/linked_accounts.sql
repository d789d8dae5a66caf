WITH RECURSIVE holders AS (
    SELECT DISTINCT uid, phone FROM user_actions WHERE uid != '' AND length(phone) >= 7 AND trim(phone, '0') != ''
),
reach(uid, other) AS (
    SELECT uid, uid FROM user_actions WHERE uid != ''
    UNION
    SELECT reach.uid, b.uid FROM reach JOIN holders AS a ON a.uid = other JOIN holders AS b USING (phone)
)
SELECT uid, min(other) AS group_uid, count(*) AS group_size, count(*) FILTER (other IN (FROM members)) AS group_members
FROM reach GROUP BY uid
