SELECT user_id, username, first_name, last_name, team_id, role
FROM (SELECT DISTINCT * FROM accounts) a
WHERE role = 'admin'
