-- Form table of the current snapshots, first group (DuckDB dialect).
WITH valid AS (
    SELECT DISTINCT fetch_id, fetched_at, response[1].league.id AS league_id,
           response[1].league.season AS season, response[1].league.standings[1] AS first_group
    FROM standings_docs WHERE len(errors) = 0 AND len(response) > 0
), current_doc AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY fetched_at DESC, fetch_id DESC) = 1
), entries AS (
    SELECT league_id, season, unnest(first_group) AS e FROM current_doc
), scored AS (
    SELECT league_id, season, e.team.id AS team_id, regexp_replace(e.team.name, '^\s+|\s+$', '', 'g') AS team,
           e.form AS form,
           CAST(3 * (length(e.form) - length(replace(e.form, 'W', ''))) + (length(e.form) - length(replace(e.form, 'D', ''))) AS INTEGER) AS form_points
    FROM entries
)
SELECT league_id, season, team_id, team, form, form_points,
       CASE WHEN form_points IS NOT NULL THEN
         CAST(1 + (SELECT count(*) FROM scored o WHERE o.league_id = s.league_id AND o.season = s.season
                   AND o.form_points > s.form_points) AS INTEGER) END AS form_rank
FROM scored s
