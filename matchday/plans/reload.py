"""Rebuilding the league tables from the raw inputs, and fixed-schema table upkeep."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchday import schemas
from matchday.plans import players as player_jobs
from matchday.plans.standings import STANDINGS_KEY, conform, current_standings
from matchday.plans.validate import check_observed
from matchday.session import job_dir
from matchday.sources import catalog, store, tables
from matchday.sources import standings as feed

PLAYERS_PARTITIONS = ["season", "team_id"]


def reload_tables(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild standings and players from the raw inputs, keeping accounts.

    Both new versions are written and checked before anything changes; one
    commit then switches the two tables together. A standings input with no
    valid document fails the job and leaves the previous versions current.
    The accounts table is registered once, by reference, and never
    rewritten. Rerunning gives the same tables and the same counts.
    """
    root = warehouse or job_dir(spark, "warehouse")
    standings = current_standings(spark, base)
    players = player_jobs.players(spark, base)
    s_path, s_metrics = store.write_version(
        standings, root, "standings", ["league_id", "season"], key=STANDINGS_KEY
    )
    check_observed(s_metrics, "standings")
    p_path, p_metrics = store.write_version(
        players, root, "players", PLAYERS_PARTITIONS, key=player_jobs.PLAYER_KEY
    )
    check_observed(p_metrics, "players", allow_empty=True)
    versions = {"standings": (s_path, ["league_id", "season"]), "players": (p_path, PLAYERS_PARTITIONS)}
    known = {r.table_name for r in store.current_versions(spark, root).collect()}
    if "accounts" not in known:
        versions["accounts"] = (os.path.join(base, "accounts.parquet"), None)
    store.commit(spark, root, versions)
    accounts = store.read_current(spark, root, "accounts").count()
    return spark.createDataFrame(
        [("standings", s_metrics["rows"]), ("players", p_metrics["rows"]), ("accounts", accounts)],
        "table_name string, row_count bigint",
    )


def table_create_append(spark: SparkSession, base: str, location: str | None = None,
                        name: str = "league_standings") -> DataFrame:
    """Create the fixed-schema standings table if absent, then append the current standings.

    The table is registered in the session catalog at a folder of the shared
    store; columns are bound by name and cast to the table's types.
    """
    where = location or os.path.join(job_dir(spark, "tables"), name)
    schema = schemas.columns_schema(schemas.STANDINGS_COLUMNS)
    catalog.create_table_if_absent(spark, name, schema, where, ["season"])
    catalog.append(conform(feed.standings(tables.standings_docs(spark, base)), schemas.STANDINGS_COLUMNS), name)
    return spark.table(name)
