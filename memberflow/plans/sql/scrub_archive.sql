SELECT DISTINCT action_id, uid, replace(user_name, chr(10), '') AS user_name,
    CASE WHEN a.phone = '' THEN '' WHEN length(a.phone) >= 7 THEN a.phone[:3] || 'xxxx' || a.phone[8:] END AS phone,
    CASE WHEN length(a.phone) >= 7 THEN 'masked' WHEN a.phone != '' THEN 'short_phone' ELSE 'absent' END AS phone_status
FROM user_actions AS a
