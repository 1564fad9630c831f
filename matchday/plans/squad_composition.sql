SELECT season, team_id, count(*) AS players,
       count(*) FILTER (WHERE position LIKE '%Defender%') AS defenders,
       count(*) FILTER (WHERE position NOT LIKE '%Defender%' AND position LIKE '%Midfielder%') AS midfielders,
       count(*) FILTER (WHERE position NOT LIKE '%Defender%' AND position NOT LIKE '%Midfielder%'
                        AND position LIKE '%Attacker%') AS attackers,
       count(*) FILTER (WHERE position NOT LIKE '%Defender%' AND position NOT LIKE '%Midfielder%'
                        AND position NOT LIKE '%Attacker%' AND position LIKE '%Goalkeeper%') AS goalkeepers,
       count(*) FILTER (WHERE position IS NULL OR NOT (position LIKE '%Defender%' OR position LIKE '%Midfielder%'
                        OR position LIKE '%Attacker%' OR position LIKE '%Goalkeeper%')) AS other_position
FROM players GROUP BY season, team_id
