SELECT user_id, count(*) AS rows_held, list_sort(list(username)) AS usernames
FROM (SELECT DISTINCT * FROM accounts) d
GROUP BY user_id HAVING count(*) > 1
