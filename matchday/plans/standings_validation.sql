-- Contradictions inside standings entries of every valid snapshot (DuckDB dialect).
WITH valid AS (
    SELECT DISTINCT fetch_id, response[1].league.id AS league_id, response[1].league.season AS season,
           response[1].league.standings AS groups
    FROM standings_docs WHERE len(errors) = 0 AND len(response) > 0
), g AS (
    SELECT fetch_id, league_id, season, unnest(groups) AS grp FROM valid
), e AS (
    SELECT fetch_id, league_id, season, unnest(grp) AS e FROM g
), checks AS (
    SELECT fetch_id, league_id, season, e.team.id AS team_id,
      (e.rank IS NULL OR e.points IS NULL OR e.goalsDiff IS NULL
       OR e."all" IS NULL OR e.home IS NULL OR e.away IS NULL
       OR e."all".goals IS NULL OR e.home.goals IS NULL OR e.away.goals IS NULL
       OR e."all".played IS NULL OR e."all".win IS NULL OR e."all".draw IS NULL OR e."all".lose IS NULL
       OR e."all".goals."for" IS NULL OR e."all".goals.against IS NULL
       OR e.home.played IS NULL OR e.home.win IS NULL OR e.home.draw IS NULL OR e.home.lose IS NULL
       OR e.home.goals."for" IS NULL OR e.home.goals.against IS NULL
       OR e.away.played IS NULL OR e.away.win IS NULL OR e.away.draw IS NULL OR e.away.lose IS NULL
       OR e.away.goals."for" IS NULL OR e.away.goals.against IS NULL) AS missing,
      (COALESCE(e."all".played <> e.home.played + e.away.played, FALSE)
       OR COALESCE(e."all".win <> e.home.win + e.away.win, FALSE)
       OR COALESCE(e."all".draw <> e.home.draw + e.away.draw, FALSE)
       OR COALESCE(e."all".lose <> e.home.lose + e.away.lose, FALSE)
       OR COALESCE(e."all".goals."for" <> e.home.goals."for" + e.away.goals."for", FALSE)
       OR COALESCE(e."all".goals.against <> e.home.goals.against + e.away.goals.against, FALSE)) AS split,
      COALESCE(e."all".win + e."all".draw + e."all".lose <> e."all".played, FALSE) AS results,
      COALESCE(e.points <> 3 * e."all".win + e."all".draw, FALSE) AS points,
      COALESCE(e.goalsDiff <> e."all".goals."for" - e."all".goals.against, FALSE) AS goal_difference
    FROM e
)
SELECT DISTINCT fetch_id, league_id, season, team_id, check_name FROM (
    SELECT fetch_id, league_id, season, team_id, 'missing' AS check_name FROM checks WHERE missing
    UNION ALL SELECT fetch_id, league_id, season, team_id, 'split' FROM checks WHERE split
    UNION ALL SELECT fetch_id, league_id, season, team_id, 'results' FROM checks WHERE results
    UNION ALL SELECT fetch_id, league_id, season, team_id, 'points' FROM checks WHERE points
    UNION ALL SELECT fetch_id, league_id, season, team_id, 'goal_difference' FROM checks WHERE goal_difference
) c
