SELECT f.team_id, n.team, f.fans
FROM (
  SELECT team_id, count(DISTINCT user_id) AS fans FROM accounts WHERE team_id <> -1 GROUP BY team_id
) f
LEFT JOIN (
  SELECT team_id, arg_max(team, season * 100000 - league_id) AS team FROM standings GROUP BY team_id
) n USING (team_id)
