SELECT action_id, uid, event_time FROM user_actions ANTI JOIN members USING (uid) WHERE event_key = 'enterOrderPage'
