-- Current standings: the newest valid snapshot of every league-season,
-- first group, one flat row per team (DuckDB dialect).
WITH valid AS (
    SELECT DISTINCT fetch_id, fetched_at,
           response[1].league.id AS league_id,
           response[1].league.season AS season,
           response[1].league.standings[1] AS first_group
    FROM standings_docs
    WHERE len(errors) = 0 AND len(response) > 0
), current_doc AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY fetched_at DESC, fetch_id DESC) = 1
), entries AS (
    SELECT league_id, season, unnest(first_group) AS e FROM current_doc
)
SELECT CAST(league_id AS INTEGER) AS league_id, CAST(season AS INTEGER) AS season,
       CAST(e.team.id AS BIGINT) AS team_id, e.rank AS rank,
       regexp_replace(e.team.name, '^\s+|\s+$', '', 'g') AS team,
       e."all".played AS played, e."all".win AS win, e."all".draw AS draw, e."all".lose AS loss,
       e."all".goals."for" AS goals_for, e."all".goals.against AS goals_against,
       e.home.played AS home_played, e.home.win AS home_win, e.home.draw AS home_draw,
       e.home.lose AS home_loss, e.home.goals."for" AS home_goals_for,
       e.home.goals.against AS home_goals_against,
       e.away.played AS away_played, e.away.win AS away_win, e.away.draw AS away_draw,
       e.away.lose AS away_loss, e.away.goals."for" AS away_goals_for,
       e.away.goals.against AS away_goals_against,
       e.points AS points
FROM entries
