SELECT league_id, season, team_id, away_played, away_win, away_goals_for, away_goals_against, home_played,
  CAST((200 * 100 * CAST(away_win AS BIGINT) + home_played) // (2 * NULLIF(home_played, 0)) AS DOUBLE) / 100 AS away_win_pct,
  CAST((200 * CAST(away_goals_for AS BIGINT) + home_played) // (2 * NULLIF(home_played, 0)) AS DOUBLE) / 100 AS away_goals_for_per_game,
  CAST((200 * CAST(away_goals_against AS BIGINT) + home_played) // (2 * NULLIF(home_played, 0)) AS DOUBLE) / 100 AS away_goals_against_per_game
FROM standings
