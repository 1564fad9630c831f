SELECT player_id, count(DISTINCT season) AS seasons, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT team_id) AS clubs, sum(goals) AS goals, sum(minutes) AS minutes
FROM players GROUP BY player_id
