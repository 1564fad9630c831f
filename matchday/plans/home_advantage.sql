SELECT league_id, season, count(*) AS teams,
  CAST(sum(home_win) AS DOUBLE) / NULLIF(sum(home_played), 0) AS home_win_share,
  CAST(sum(away_win) AS DOUBLE) / NULLIF(sum(away_played), 0) AS away_win_share,
  CAST(sum(home_goals_for) AS DOUBLE) / NULLIF(sum(home_played), 0) AS home_goals_per_game,
  CAST(sum(away_goals_for) AS DOUBLE) / NULLIF(sum(away_played), 0) AS away_goals_per_game
FROM standings GROUP BY league_id, season
