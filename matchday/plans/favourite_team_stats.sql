SELECT f.user_id, f.username, f.team_id, s.league_id, s.season, s.rank, s.team, s.points, s.played, s.win,
       s.draw, s.loss,
       CAST((200 * 100 * CAST(s.win AS BIGINT) + s.played) // (2 * NULLIF(s.played, 0)) AS DOUBLE) / 100 AS win_pct,
       CAST((200 * CAST(s.goals_for AS BIGINT) + s.played) // (2 * NULLIF(s.played, 0)) AS DOUBLE) / 100 AS goals_for_per_game,
       CAST((200 * CAST(s.goals_against AS BIGINT) + s.played) // (2 * NULLIF(s.played, 0)) AS DOUBLE) / 100 AS goals_against_per_game,
       CAST((200 * 100 * CAST(s.home_win AS BIGINT) + s.home_played) // (2 * NULLIF(s.home_played, 0)) AS DOUBLE) / 100 AS home_win_pct,
       CAST((200 * 100 * CAST(s.away_win AS BIGINT) + s.away_played) // (2 * NULLIF(s.away_played, 0)) AS DOUBLE) / 100 AS away_win_pct
FROM (SELECT DISTINCT * FROM accounts) f
JOIN (
  SELECT * FROM standings
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY season DESC, league_id) = 1
) s USING (team_id)
WHERE f.team_id <> -1
