-- Player statistics from legacy squad CSV lines (DuckDB dialect).
WITH lines AS (
    SELECT file_name, line_no, line,
           TRY_CAST(regexp_extract(file_name, '^squad_([0-9]+)_([0-9]+)( \(1\))?\.csv$', 1) AS INTEGER) AS season,
           regexp_extract(file_name, '^squad_([0-9]+)_([0-9]+)( \(1\))?\.csv$', 3) <> '' AS is_copy,
           regexp_extract_all(line, '(?:^|,)("(?:[^"\\]|\\.)*"|[^,"]*)', 1) AS f
    FROM squad_csv_lines
    WHERE trim(line) <> '' AND regexp_full_match(line, '^("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*),("(?:[^"\\]|\\.)*"|[^,"]*)$')
), typed AS (
    SELECT season, is_copy, file_name, line_no,
           TRY_CAST(f[16] AS BIGINT) AS team_id, TRY_CAST(f[1] AS BIGINT) AS player_id,
           f[2] AS raw_name, f[3] AS raw_nat, f[6] AS raw_pos,
           TRY_CAST(f[4] AS INTEGER) AS played, TRY_CAST(f[5] AS INTEGER) AS minutes,
           TRY_CAST(f[7] AS INTEGER) AS shots, TRY_CAST(f[8] AS INTEGER) AS goals,
           TRY_CAST(f[9] AS INTEGER) AS goals_conceded, TRY_CAST(f[10] AS INTEGER) AS assists,
           TRY_CAST(f[11] AS INTEGER) AS passes, TRY_CAST(f[12] AS INTEGER) AS key_passes,
           TRY_CAST(f[13] AS INTEGER) AS accuracy, TRY_CAST(f[14] AS INTEGER) AS yellow_cards,
           TRY_CAST(f[15] AS INTEGER) AS red_cards,
           list_bool_and([regexp_full_match(f[i], '-?[0-9]+') FOR i IN [1,4,5,7,8,9,10,11,12,13,14,15,16]]) AS ints_ok,
           len(f) AS n
    FROM lines WHERE season IS NOT NULL
)
SELECT season, team_id, player_id,
       CASE WHEN raw_name LIKE '"%' THEN regexp_replace(raw_name[2:-2], '\\(.)', '\1', 'g')
            WHEN raw_name = '' THEN NULL ELSE raw_name END AS name,
       CASE WHEN raw_nat LIKE '"%' THEN regexp_replace(raw_nat[2:-2], '\\(.)', '\1', 'g')
            WHEN raw_nat IN ('', '0') THEN NULL ELSE raw_nat END AS nationality,
       played, minutes,
       CASE WHEN raw_pos LIKE '"%' THEN regexp_replace(raw_pos[2:-2], '\\(.)', '\1', 'g')
            WHEN raw_pos IN ('', '0') THEN NULL ELSE raw_pos END AS position,
       shots, goals, goals_conceded, assists, passes, key_passes, accuracy, yellow_cards, red_cards
FROM typed
WHERE n = 16 AND ints_ok AND team_id IS NOT NULL AND player_id IS NOT NULL
  AND played IS NOT NULL AND minutes IS NOT NULL AND shots IS NOT NULL AND goals IS NOT NULL
  AND goals_conceded IS NOT NULL AND assists IS NOT NULL AND passes IS NOT NULL AND key_passes IS NOT NULL
  AND accuracy IS NOT NULL AND yellow_cards IS NOT NULL AND red_cards IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, team_id, player_id ORDER BY is_copy, line_no) = 1
