SELECT s.league_id, s.season, s.team_id, s.team, s.points, COALESCE(c.complete, FALSE) AS complete
FROM standings s
JOIN (
  SELECT t.league_id, t.season, bool_and(COALESCE(t.played = 2 * (n.teams - 1), FALSE)) AS complete
  FROM standings t
  JOIN (SELECT league_id, season, count(*) AS teams FROM standings GROUP BY league_id, season) n
    USING (league_id, season)
  GROUP BY t.league_id, t.season
) c USING (league_id, season)
WHERE s.rank = 1
