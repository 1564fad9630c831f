SELECT d.user_id, d.username, d.password AS credential, d.first_name, d.last_name,
       CASE WHEN d.team_id = -1 THEN NULL ELSE d.team_id END AS team_id, d.role,
       count(*) OVER (PARTITION BY d.user_id) > 1 AS id_conflict
FROM (SELECT DISTINCT * FROM accounts) d
