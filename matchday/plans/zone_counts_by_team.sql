SELECT team_id, zone, count(DISTINCT (league_id, season)) AS seasons, max(season) AS last_season
FROM (
  SELECT league_id, season, team_id,
    CASE WHEN rank BETWEEN 1 AND 4 THEN 'champions' WHEN rank BETWEEN 5 AND 6 THEN 'europa'
         WHEN rank = 7 THEN 'conference' WHEN rank >= 18 THEN 'relegation' END AS zone
  FROM standings
) z
WHERE zone IS NOT NULL
GROUP BY team_id, zone
