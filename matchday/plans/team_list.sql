SELECT league_id, season, team_id, team FROM standings
