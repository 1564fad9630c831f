SELECT a.* FROM accounts a
WHERE a.user_id NOT IN (
  SELECT user_id FROM account_requests WHERE action = 'delete_account' AND user_id IS NOT NULL
)
