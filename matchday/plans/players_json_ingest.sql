-- Player statistics from saved pages (DuckDB dialect): newest page per
-- (season, team, player), first statistics entry, missing numbers as 0.
WITH pages AS (
    SELECT DISTINCT page_id, fetched_at, body FROM player_pages WHERE json_valid(body)
), used AS (
    SELECT page_id, fetched_at, CAST(body AS JSON) AS j FROM pages
    WHERE json_type(CAST(body AS JSON), '$.response') = 'ARRAY'
      AND json_array_length(CAST(body AS JSON), '$.response') > 0
), elements AS (
    SELECT page_id, fetched_at, j, unnest(range(CAST(json_array_length(j, '$.response') AS BIGINT))) AS pos
    FROM used
), flat AS (
    SELECT page_id, fetched_at, pos,
           TRY_CAST(json_extract_string(j, '$.parameters.season') AS INTEGER) AS season,
           COALESCE(TRY_CAST(json_extract_string(j, '$.parameters.team') AS BIGINT),
                    TRY_CAST(json_extract_string(j, '$.response[' || pos || '].statistics[0].team.id') AS BIGINT)) AS team_id,
           json_extract(j, '$.response[' || pos || ']') AS x
    FROM elements
)
SELECT season, team_id,
       TRY_CAST(json_extract_string(x, '$.player.id') AS BIGINT) AS player_id,
       json_extract_string(x, '$.player.name') AS name,
       json_extract_string(x, '$.player.nationality') AS nationality,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].games.appearences') AS INTEGER), 0) AS played,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].games.minutes') AS INTEGER), 0) AS minutes,
       json_extract_string(x, '$.statistics[0].games.position') AS position,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].shots.total') AS INTEGER), 0) AS shots,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].goals.total') AS INTEGER), 0) AS goals,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].goals.conceded') AS INTEGER), 0) AS goals_conceded,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].goals.assists') AS INTEGER), 0) AS assists,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].passes.total') AS INTEGER), 0) AS passes,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].passes.key') AS INTEGER), 0) AS key_passes,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].passes.accuracy') AS INTEGER), 0) AS accuracy,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].cards.yellow') AS INTEGER), 0) AS yellow_cards,
       COALESCE(TRY_CAST(json_extract_string(x, '$.statistics[0].cards.red') AS INTEGER), 0) AS red_cards
FROM flat
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY season, team_id, TRY_CAST(json_extract_string(x, '$.player.id') AS BIGINT)
    ORDER BY fetched_at DESC, page_id DESC, pos) = 1
