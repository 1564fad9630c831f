-- Rates rounded half away from zero from the exact quotient, in integers.
SELECT league_id, season, team_id, rank, team, points, played, win, draw, loss, goals_for, goals_against,
  home_played, home_win, home_draw, home_loss, home_goals_for, home_goals_against,
  away_played, away_win, away_draw, away_loss, away_goals_for, away_goals_against,
  CAST((200 * 100 * CAST(win AS BIGINT) + played) // (2 * NULLIF(played, 0)) AS DOUBLE) / 100 AS win_pct,
  CAST((200 * CAST(goals_for AS BIGINT) + played) // (2 * NULLIF(played, 0)) AS DOUBLE) / 100 AS goals_for_per_game,
  CAST((200 * CAST(goals_against AS BIGINT) + played) // (2 * NULLIF(played, 0)) AS DOUBLE) / 100 AS goals_against_per_game,
  CAST((200 * 100 * CAST(home_win AS BIGINT) + home_played) // (2 * NULLIF(home_played, 0)) AS DOUBLE) / 100 AS home_win_pct,
  CAST((200 * CAST(home_goals_for AS BIGINT) + home_played) // (2 * NULLIF(home_played, 0)) AS DOUBLE) / 100 AS home_goals_for_per_game,
  CAST((200 * CAST(home_goals_against AS BIGINT) + home_played) // (2 * NULLIF(home_played, 0)) AS DOUBLE) / 100 AS home_goals_against_per_game,
  CAST((200 * 100 * CAST(away_win AS BIGINT) + away_played) // (2 * NULLIF(away_played, 0)) AS DOUBLE) / 100 AS away_win_pct,
  CAST((200 * CAST(away_goals_for AS BIGINT) + away_played) // (2 * NULLIF(away_played, 0)) AS DOUBLE) / 100 AS away_goals_for_per_game,
  CAST((200 * CAST(away_goals_against AS BIGINT) + away_played) // (2 * NULLIF(away_played, 0)) AS DOUBLE) / 100 AS away_goals_against_per_game
FROM standings
