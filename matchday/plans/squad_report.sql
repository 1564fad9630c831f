SELECT t.league_id, p.season, p.team_id, t.team,
       CASE WHEN p.position LIKE '%Defender%' THEN 'Defender' WHEN p.position LIKE '%Midfielder%' THEN 'Midfielder'
            WHEN p.position LIKE '%Attacker%' THEN 'Attacker' WHEN p.position LIKE '%Goalkeeper%' THEN 'Goalkeeper' END
         AS position_group,
       CASE WHEN p.position LIKE '%Defender%' THEN 1 WHEN p.position LIKE '%Midfielder%' THEN 2
            WHEN p.position LIKE '%Attacker%' THEN 3 WHEN p.position LIKE '%Goalkeeper%' THEN 4 END AS group_order,
       p.player_id, p.name, p.nationality, p.played, p.minutes, p.shots, p.goals,
       CAST((200 * 100 * CAST(p.goals AS BIGINT) + p.shots) // (2 * NULLIF(p.shots, 0)) AS DOUBLE) / 100 AS conversion_rate,
       p.assists, p.passes, p.key_passes, p.accuracy, p.yellow_cards, p.red_cards
FROM players p
JOIN (SELECT season, team_id, min(league_id) AS league_id, arg_min(team, league_id) AS team
      FROM standings GROUP BY season, team_id) t USING (season, team_id)
WHERE p.position LIKE '%Defender%' OR p.position LIKE '%Midfielder%' OR p.position LIKE '%Attacker%'
   OR p.position LIKE '%Goalkeeper%'
