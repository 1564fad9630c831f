SELECT s.league_id, s.season, s.team_id, COALESCE(c.y, 0) AS yellow_cards, COALESCE(c.r, 0) AS red_cards,
       CAST(COALESCE(c.y, 0) + COALESCE(c.r, 0) AS DOUBLE) / NULLIF(s.played, 0) AS cards_per_game
FROM standings s
LEFT JOIN (SELECT season, team_id, sum(yellow_cards) AS y, sum(red_cards) AS r FROM players GROUP BY season, team_id) c
  USING (season, team_id)
