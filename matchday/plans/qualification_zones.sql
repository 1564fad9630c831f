SELECT league_id, season,
  CASE WHEN rank BETWEEN 1 AND 4 THEN 'champions' WHEN rank BETWEEN 5 AND 6 THEN 'europa'
       WHEN rank = 7 THEN 'conference' WHEN rank >= 18 THEN 'relegation' END AS zone,
  rank, team_id, team, points
FROM standings
WHERE rank BETWEEN 1 AND 7 OR rank >= 18
