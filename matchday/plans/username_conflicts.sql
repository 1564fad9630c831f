SELECT normalized, user_id, username, group_rows
FROM (
  SELECT lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS normalized, user_id, username,
         count(*) OVER (PARTITION BY lower(regexp_replace(username, '^\s+|\s+$', '', 'g'))) AS group_rows
  FROM (SELECT DISTINCT * FROM accounts) d
) x
WHERE group_rows > 1
