SELECT * FROM offset_ledger WHERE consumer IN ('orders', 'new_members', 'activity', 'alerts')
