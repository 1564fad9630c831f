"""Jobs over the player sources: ingest, the players table and squad reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import matches as match_ops
from matchday.operators import player_identity
from matchday.operators import players as ops
from matchday.plans.standings import conform, current_standings
from matchday.plans.validate import check_observed
from matchday.session import job_dir, materialize
from matchday.sources import player_pages as pages_src
from matchday.sources import squad_csv, store, tables

PLAYER_KEY = ["season", "team_id", "player_id"]
PARTITIONS = ["season", "team_id"]


def json_players(spark: SparkSession, base: str, pages: DataFrame | None = None) -> DataFrame:
    pages = pages if pages is not None else tables.player_pages(spark, base)
    return conform(pages_src.player_rows(pages_src.parse_bodies(pages)), schemas.PLAYER_COLUMNS)


def csv_players(spark: SparkSession, base: str) -> DataFrame:
    return conform(squad_csv.player_rows(tables.squad_csv_lines(spark, base)), schemas.PLAYER_COLUMNS)


def players(spark: SparkSession, base: str, pages: DataFrame | None = None) -> DataFrame:
    """The players table as a plan: both sources, teams of the current standings."""
    return conform(
        ops.players_table(json_players(spark, base, pages), csv_players(spark, base), current_standings(spark, base)),
        schemas.PLAYER_COLUMNS,
    )


def players_json_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Parse saved pages into player rows; unusable pages and teamless players are quarantined."""
    root = out_root or job_dir(spark, "players_json")
    parsed = pages_src.parse_bodies(tables.player_pages(spark, base))
    rows = conform(pages_src.player_rows(parsed), schemas.PLAYER_COLUMNS)
    versions = {
        "players_json": (store.write_version(rows, root, "players_json"), None),
        "pages_quarantine": (store.write_version(pages_src.quarantined_pages(parsed), root, "pages_quarantine"), None),
        "players_no_team": (
            store.write_version(pages_src.players_without_team(parsed), root, "players_no_team"),
            None,
        ),
    }
    store.commit(spark, root, versions)
    return conform(spark.read.parquet(versions["players_json"][0]), schemas.PLAYER_COLUMNS)


def players_csv_ingest(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Parse squad CSV lines into player rows; malformed lines are quarantined."""
    root = out_root or job_dir(spark, "players_csv")
    lines = tables.squad_csv_lines(spark, base)
    rows_path = store.write_version(csv_players(spark, base), root, "players_csv")
    bad_path = store.write_version(squad_csv.malformed_lines(lines), root, "csv_quarantine")
    store.commit(spark, root, {"players_csv": (rows_path, None), "csv_quarantine": (bad_path, None)})
    return conform(spark.read.parquet(rows_path), schemas.PLAYER_COLUMNS)


def players_table_build(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write the players table partitioned by season and team as a whole new version.

    A whole-table version replaces every partition, so teams that left the
    standings disappear.
    """
    root = out_root or job_dir(spark, "players")
    path, metrics = store.write_version(players(spark, base), root, "players", PARTITIONS, key=PLAYER_KEY)
    check_observed(metrics, "players", allow_empty=True)
    store.commit(spark, root, {"players": (path, PARTITIONS)})
    return conform(spark.read.parquet(path), schemas.PLAYER_COLUMNS)


def partial_refresh(
    spark: SparkSession, base: str, cutoff: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Refresh only the team-season partitions covered by pages fetched after ``cutoff``.

    The table as of ``cutoff`` is built from the pages fetched until then as a new
    version, which readers see only once it is refreshed. That is done with the dynamic partition overwrite mode: only
    the (season, team_id) folders present in the new rows are replaced, and
    every other folder keeps its files. Without a cutoff, the median fetch
    time of the pages is used.
    """
    root = out_root or job_dir(spark, "players_refresh")
    pages = tables.player_pages(spark, base)
    if cutoff is None:
        cutoff = pages.select(F.percentile_approx(F.col("fetched_at").cast("double"), 0.5).alias("c")).first()["c"]
        cutoff_col = F.timestamp_seconds(F.lit(cutoff))
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    old_pages = pages.filter(F.col("fetched_at") <= cutoff_col)
    new_pages = pages.filter(F.col("fetched_at") > cutoff_col)
    old = players(spark, base, old_pages)
    path = store.write_version(old, root, "players", PARTITIONS)
    keys = current_standings(spark, base).select(*PARTITIONS).distinct()
    fresh = json_players(spark, base, new_pages).join(keys, PARTITIONS, "left_semi")
    refresh_partitions(fresh, path)
    store.commit(spark, root, {"players": (path, PARTITIONS)})
    return conform(spark.read.parquet(path), schemas.PLAYER_COLUMNS)


def refresh_partitions(fresh: DataFrame, table_path: str) -> None:
    """Overwrite only the partitions of ``table_path`` that ``fresh`` has rows for."""
    (
        fresh.hint("rebalance", *PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**store.MOVED_BY_TASKS)
        .partitionBy(*PARTITIONS)
        .parquet(table_path)
    )


def squad_report(spark: SparkSession, base: str, team_id: int | None = None) -> DataFrame:
    return ops.squad_report(players(spark, base), current_standings(spark, base), team_id)


def squad_rows(spark: SparkSession, base: str) -> DataFrame:
    """The squad report without its order, for further work."""
    return ops.squad_rows(players(spark, base), current_standings(spark, base))


def squad_top_n(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return ops.squad_top_n(squad_rows(spark, base), n)


def squad_composition(spark: SparkSession, base: str) -> DataFrame:
    return ops.squad_composition(players(spark, base))


def top_scorers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return ops.top_scorers(players(spark, base), current_standings(spark, base), k)


def player_season_totals(spark: SparkSession, base: str) -> DataFrame:
    return ops.player_season_totals(players(spark, base))


def player_careers(spark: SparkSession, base: str) -> DataFrame:
    return ops.player_careers(players(spark, base))


def team_discipline(spark: SparkSession, base: str) -> DataFrame:
    return ops.team_discipline(current_standings(spark, base), players(spark, base))


def injury_list(spark: SparkSession, base: str) -> DataFrame:
    parsed = pages_src.parse_bodies(tables.player_pages(spark, base))
    return pages_src.injured_players(parsed).select(
        F.col("season").cast("int"), F.col("team_id").cast("long"), F.col("player_id").cast("long"),
        "name", "position",
    )


def player_pages_validation(spark: SparkSession, base: str) -> DataFrame:
    return pages_src.classify_pages(tables.player_pages(spark, base))


def player_pages_refetch(spark: SparkSession, base: str) -> DataFrame:
    """Player pages that are missing or were saved broken, for teams without a squad file."""
    from_files = csv_players(spark, base).select(*PARTITIONS)
    wanted = current_standings(spark, base).select(*PARTITIONS).join(from_files, PARTITIONS, "left_anti")
    saved = pages_src.saved_page_numbers(pages_src.parse_bodies(tables.player_pages(spark, base)))
    return pages_src.missing_pages(wanted, saved)


def player_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Players who changed club within a season, with their clubs in order of first appearance."""
    matches = match_ops.current_matches(tables.match_docs(spark, base))
    return ops.player_transfers(players(spark, base), match_ops.first_appearances(matches))


def player_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of ids that may be one player, by name and date of birth."""
    people = pages_src.page_people(tables.player_pages(spark, base))
    return player_identity.possible_duplicates(player_identity.identities(people))


def players_csv_export(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write the players table as squad CSV lines, one file set per season and team."""
    root = out_root or job_dir(spark, "players_csv_export")
    lines = materialize(ops.csv_lines(players(spark, base)))
    path = store.write_version(
        lines.select("line", F.col("season").alias("s"), F.col("team_id").alias("t")),
        root, "squad_files", ["s", "t"], fmt="text",
    )
    store.commit(spark, root, {"squad_files": (path, ["s", "t"])})
    return lines


def minutes_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return ops.minutes_percentiles(squad_rows(spark, base))


def _squad_group(spark: SparkSession, base: str, group: str) -> DataFrame:
    return squad_report(spark, base).filter(F.col("position_group") == group)


def squad_defenders(spark: SparkSession, base: str) -> DataFrame:
    """Every team's defenders, most minutes first."""
    return _squad_group(spark, base, "Defender")


def squad_midfielders(spark: SparkSession, base: str) -> DataFrame:
    """Every team's midfielders, most minutes first."""
    return _squad_group(spark, base, "Midfielder")


def squad_attackers(spark: SparkSession, base: str) -> DataFrame:
    """Every team's attackers, most minutes first."""
    return _squad_group(spark, base, "Attacker")


def squad_goalkeepers(spark: SparkSession, base: str) -> DataFrame:
    """Every team's goalkeepers, most minutes first."""
    return _squad_group(spark, base, "Goalkeeper")


def players_in_league(spark: SparkSession, base: str) -> DataFrame:
    """Player rows of both sources whose team plays in the current standings (not written)."""
    return players(spark, base)
