SELECT action_id, a.ip, ip_num, province AS region
FROM user_actions AS a JOIN places ON a.ip IS NOT DISTINCT FROM places.ip
