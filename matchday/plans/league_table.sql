SELECT league_id, season, rank, team_id, team, points, played, win, draw, loss
FROM standings
ORDER BY league_id, season, rank, team_id
