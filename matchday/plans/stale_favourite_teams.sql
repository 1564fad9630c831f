SELECT user_id, username, team_id
FROM (SELECT DISTINCT * FROM accounts) d
WHERE team_id <> -1
  AND team_id NOT IN (SELECT team_id FROM standings WHERE season = (SELECT max(season) FROM standings))
