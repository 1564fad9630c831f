SELECT user_id, username, first_name, last_name
FROM (SELECT DISTINCT * FROM accounts) a
WHERE role <> 'admin' AND team_id = -1
