-- Players of both sources, pages first, for teams of the current standings.
SELECT * EXCLUDE (src) FROM (
    SELECT *, 0 AS src FROM players_json
    UNION ALL
    SELECT *, 1 AS src FROM players_csv
) u
WHERE (season, team_id) IN (SELECT season, team_id FROM standings)
QUALIFY row_number() OVER (PARTITION BY season, team_id, player_id ORDER BY src) = 1
