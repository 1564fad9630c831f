SELECT fetch_id, fetched_at, league_id, season, team_id, prev_rank, rank,
       CAST(prev_rank - rank AS INTEGER) AS rank_change, CAST(points - prev_points AS INTEGER) AS points_gained
FROM (
  SELECT *, lag(rank) OVER w AS prev_rank, lag(points) OVER w AS prev_points, lag(fetch_id) OVER w AS prev_fetch
  FROM history
  WINDOW w AS (PARTITION BY league_id, season, team_id ORDER BY fetched_at, fetch_id)
) x
WHERE prev_fetch IS NOT NULL
