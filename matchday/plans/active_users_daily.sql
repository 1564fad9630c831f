SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests, count(DISTINCT user_id) AS active_users
FROM (SELECT DISTINCT ON (request_id) * FROM account_requests) r
GROUP BY 1
