-- Every entry of every group of every valid standings document (DuckDB dialect).
WITH valid AS (
    SELECT DISTINCT fetch_id, fetched_at, response[1].league.id AS league_id,
           response[1].league.season AS season, response[1].league.standings AS groups
    FROM standings_docs WHERE len(errors) = 0 AND len(response) > 0
), g AS (
    SELECT fetch_id, fetched_at, league_id, season, unnest(range(len(groups))) AS group_no, groups FROM valid
), e AS (
    SELECT fetch_id, fetched_at, league_id, season, group_no, unnest(groups[group_no + 1]) AS e FROM g
)
SELECT fetch_id, fetched_at, league_id, season, CAST(group_no AS INTEGER) AS group_no, e."group" AS group_name,
       e.team.id AS team_id, regexp_replace(e.team.name, '^\s+|\s+$', '', 'g') AS team, e.rank AS rank,
       e.points AS points, e.goalsDiff AS goals_diff, e.form AS form, e."all".played AS played,
       e."all".win AS win, e."all".draw AS draw, e."all".lose AS loss, e."all".goals."for" AS goals_for,
       e."all".goals.against AS goals_against, e.home.played AS home_played, e.away.played AS away_played
FROM e
