SELECT league_id, season, rank, player_id, name, team_id, team, goals, assists, minutes FROM (
  SELECT t.league_id, p.season, p.player_id, p.name, p.team_id, t.team, p.goals, p.assists, p.minutes,
         CAST(rank() OVER (PARTITION BY t.league_id, p.season ORDER BY p.goals DESC) AS INTEGER) AS rank
  FROM players p
  JOIN (SELECT season, team_id, min(league_id) AS league_id, arg_min(team, league_id) AS team
        FROM standings GROUP BY season, team_id) t USING (season, team_id)
  WHERE p.goals > 0
) r WHERE rank <= 10
