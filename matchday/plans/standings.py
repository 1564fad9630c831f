"""Jobs over the standings feed: ingest, history, validation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import standings as ops
from matchday.plans.validate import check_observed
from matchday.session import job_dir
from matchday.sources import standings as feed
from matchday.sources import store, tables

STANDINGS_KEY = ["league_id", "season", "team_id"]


def conform(df: DataFrame, columns: list[tuple[str, object]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def current_standings(spark: SparkSession, base: str) -> DataFrame:
    """Flat current standings computed from the saved feed documents."""
    return conform(feed.standings(tables.standings_docs(spark, base)), schemas.STANDINGS_COLUMNS)


def standings_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Build the standings table and make it current once it validates.

    Documents with feed errors or an empty response are written to a
    quarantine table. The new standings version is written partitioned by
    league and season, checked (rows present, no NULL key; the key is unique
    by construction) from metrics the write itself gathers, and only then
    committed, so a bad load leaves the previous table current.
    """
    root = out_root or job_dir(spark, "standings")
    docs = tables.standings_docs(spark, base)
    table = conform(feed.standings(docs), schemas.STANDINGS_COLUMNS)
    quarantine_path = store.write_version(feed.quarantined_documents(docs), root, "standings_quarantine")
    path, metrics = store.write_version(table, root, "standings", ["league_id", "season"], key=STANDINGS_KEY)
    check_observed(metrics, "standings")
    written = conform(spark.read.parquet(path), schemas.STANDINGS_COLUMNS)
    store.commit(
        spark,
        root,
        {"standings": (path, ["league_id", "season"]), "standings_quarantine": (quarantine_path, None)},
    )
    return written


def league_table(spark: SparkSession, base: str) -> DataFrame:
    return ops.league_table(current_standings(spark, base))


def team_list(spark: SparkSession, base: str) -> DataFrame:
    return ops.team_list(current_standings(spark, base))


MOST_COMMON = "most common"


def team_lookup(spark: SparkSession, base: str, team_id: int | str | None = MOST_COMMON) -> DataFrame:
    """Look up one team; by default the most common of the table. A null id finds none."""
    standings = current_standings(spark, base)
    if team_id == MOST_COMMON:
        first = standings.groupBy("team_id").count().orderBy(F.desc("count"), "team_id").first()
        team_id = first["team_id"] if first else None
    return ops.team_lookup(standings, team_id)


def team_stats(spark: SparkSession, base: str, team_id: int | None = None) -> DataFrame:
    return ops.team_stats(current_standings(spark, base), team_id)


def team_stats_away_compat(spark: SparkSession, base: str) -> DataFrame:
    return ops.team_stats_away_compat(current_standings(spark, base))


def qualification_zones(spark: SparkSession, base: str) -> DataFrame:
    return ops.qualification_zones(current_standings(spark, base))


def season_champions(spark: SparkSession, base: str) -> DataFrame:
    return ops.season_champions(current_standings(spark, base))


def home_advantage(spark: SparkSession, base: str) -> DataFrame:
    return ops.home_advantage(current_standings(spark, base))


def zone_counts_by_team(spark: SparkSession, base: str) -> DataFrame:
    return ops.zone_counts_by_team(ops.qualification_zones(current_standings(spark, base)))


def form_table(spark: SparkSession, base: str) -> DataFrame:
    current = feed.current_documents(tables.standings_docs(spark, base))
    first_group = current.select(
        "league_id", "season", F.explode(F.get(F.col("standings"), 0)).alias("e")
    )
    return ops.form_table(first_group)


HISTORY_COLUMNS = [
    ("fetch_id", schemas.LONG), ("fetched_at", schemas.TS), ("league_id", schemas.INT),
    ("season", schemas.INT), ("group_no", schemas.INT), ("group_name", schemas.STR),
    ("team_id", schemas.LONG), ("team", schemas.STR), ("rank", schemas.INT), ("points", schemas.INT),
    ("goals_diff", schemas.INT), ("form", schemas.STR), ("played", schemas.INT), ("win", schemas.INT),
    ("draw", schemas.INT), ("loss", schemas.INT), ("goals_for", schemas.INT),
    ("goals_against", schemas.INT), ("home_played", schemas.INT), ("away_played", schemas.INT),
]


def snapshot_history(spark: SparkSession, base: str) -> DataFrame:
    return conform(
        ops.snapshot_history(feed.snapshot_entries(tables.standings_docs(spark, base))),
        HISTORY_COLUMNS,
    )


def standings_snapshots_flatten(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write the history of all valid snapshots partitioned by season."""
    root = out_root or job_dir(spark, "standings_history")
    history = store.publish(snapshot_history(spark, base), root, "standings_history", ["season"])
    return conform(history, HISTORY_COLUMNS)


def rank_changes(spark: SparkSession, base: str) -> DataFrame:
    return ops.rank_changes(snapshot_history(spark, base))


def league_strength(spark: SparkSession, base: str) -> DataFrame:
    """Spread of points and goal difference in the current table of every league-season."""
    current = feed.current_documents(tables.standings_docs(spark, base))
    return ops.league_strength(ops.snapshot_history(feed.group_entries(current)))


def standings_validation(spark: SparkSession, base: str) -> DataFrame:
    return ops.standings_checks(feed.snapshot_entries(tables.standings_docs(spark, base)))


def standings_json_export(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """One nested JSON document per league-season, written as JSON lines.

    Each document is written to its own league/season folder; the rows
    returned are the documents read back from the written files.
    """
    root = out_root or job_dir(spark, "standings_json")
    docs = ops.league_documents(current_standings(spark, base))
    path = store.write_version(
        docs.withColumn("league", F.col("league_id")).withColumn("year", F.col("season")),
        root, "league_tables", ["league", "year"], fmt="json",
    )
    written = spark.read.schema(docs.schema).json(path)
    return written.select("league_id", "season", "teams")


def standings_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Saved standings documents held back: feed errors or an empty response."""
    return feed.quarantined_documents(tables.standings_docs(spark, base))


def _zone(spark: SparkSession, base: str, name: str) -> DataFrame:
    return ops.qualification_zones(current_standings(spark, base)).filter(F.col("zone") == name)


def zone_champions(spark: SparkSession, base: str) -> DataFrame:
    """Teams in the champions qualification places (ranks 1 to 4) of every league-season."""
    return _zone(spark, base, "champions")


def zone_europa(spark: SparkSession, base: str) -> DataFrame:
    """Teams in the europa qualification places (ranks 5 and 6)."""
    return _zone(spark, base, "europa")


def zone_conference(spark: SparkSession, base: str) -> DataFrame:
    """The team in the conference qualification place (rank 7)."""
    return _zone(spark, base, "conference")


def zone_relegation(spark: SparkSession, base: str) -> DataFrame:
    """Teams in the relegation zone (rank 18 and below)."""
    return _zone(spark, base, "relegation")


def _slice(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    stats = ops.team_stats(current_standings(spark, base))
    counters = ["played", "win", "draw", "loss", "goals_for", "goals_against"]
    rates = ["win_pct", "goals_for_per_game", "goals_against_per_game"]
    return stats.select(
        "league_id", "season", "team_id", "team", "rank", "points",
        *[F.col(prefix + c).alias(c) for c in counters + rates],
    )


def team_stats_overall(spark: SparkSession, base: str) -> DataFrame:
    """Every team's overall record and rates."""
    return _slice(spark, base, "")


def team_stats_home(spark: SparkSession, base: str) -> DataFrame:
    """Every team's home record and rates, divided by home games."""
    return _slice(spark, base, "home_")


def team_stats_away(spark: SparkSession, base: str) -> DataFrame:
    """Every team's away record and rates, divided by away games."""
    return _slice(spark, base, "away_")
