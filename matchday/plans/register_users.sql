SELECT * FROM accounts
UNION ALL
SELECT -request_id - 1 AS user_id, username, password, first_name, last_name,
       CAST(-1 AS BIGINT) AS team_id, 'user' AS role
FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY request_id) AS claim
  FROM account_requests
  WHERE action = 'sign_up' AND username IS NOT NULL AND password IS NOT NULL
    AND first_name IS NOT NULL AND last_name IS NOT NULL
) s
WHERE claim = 1 AND username NOT IN (SELECT username FROM accounts)
