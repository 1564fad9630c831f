WITH attempts AS (
  SELECT DISTINCT ON (request_id) request_id, requested_at, username, password
  FROM account_requests WHERE action = 'log_in'
), m AS (
  SELECT t.request_id, count(a.user_id) AS matches,
         min(a.user_id) AS user_id, min(a.first_name) AS first_name, min(a.last_name) AS last_name,
         min(a.team_id) AS team_id, min(a.role) AS role
  FROM attempts t LEFT JOIN accounts a ON a.username = t.username AND a.password = t.password
  GROUP BY t.request_id
)
SELECT t.request_id, t.requested_at, t.username, m.matches = 1 AS success,
       CASE WHEN m.matches = 1 THEN m.user_id END AS user_id,
       CASE WHEN m.matches = 1 THEN m.first_name END AS first_name,
       CASE WHEN m.matches = 1 THEN m.last_name END AS last_name,
       CASE WHEN m.matches = 1 THEN m.team_id END AS team_id,
       CASE WHEN m.matches = 1 THEN m.role END AS role
FROM attempts t JOIN m USING (request_id)
