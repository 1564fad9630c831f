"""Jobs over saved match documents."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import lineups, ratings
from matchday.operators import matches as ops
from matchday.operators import player_impact as impact
from matchday.plans import players
from matchday.plans.standings import current_standings
from matchday.session import job_dir
from matchday.sources import standings as feed
from matchday.sources import tables
from matchday.streaming import requests as rs


def favourite_team_next_match(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """When, where and against whom every fan's team plays next.

    ``now`` is the time of the newest saved match document unless given.
    """
    docs = tables.match_docs(spark, base)
    if now is None:
        now = docs.agg(F.max("fetched_at")).first()[0]
    matches = ops.current_matches(docs)
    return ops.favourite_team_next_match(tables.accounts(spark, base), matches, F.lit(now).cast("timestamp"))


def match_preview(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Ranks, earlier meetings and injured players for every match after ``now``, by default the newest document's time."""
    docs = tables.match_docs(spark, base)
    if now is None:
        now = docs.agg(F.max("fetched_at")).first()[0]
    return ops.match_previews(
        ops.current_matches(docs), F.lit(now).cast("timestamp"), current_standings(spark, base), players.injury_list(spark, base))


def standings_results_check(spark: SparkSession, base: str) -> DataFrame:
    """Every number of the current league tables that disagrees with the saved results."""
    heads = feed.document_heads(tables.standings_docs(spark, base))
    fetched = heads.groupBy("league_id", "season").agg(F.max("fetched_at").alias("fetched_at"))
    matches = ops.current_matches(tables.match_docs(spark, base))
    return ops.results_check(current_standings(spark, base), fetched, matches)


def match_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Chances of home win, draw and away win in every match of the latest season."""
    return ratings.match_forecast(ops.current_matches(tables.match_docs(spark, base)))


def team_strength(spark: SparkSession, base: str) -> DataFrame:
    """Every team's strength in a league-season, with that of its opponents counted in."""
    return ratings.team_strength(ops.counted_results(ops.current_matches(tables.match_docs(spark, base))))


def team_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every team's unbeaten and winless runs."""
    return ops.team_runs(ops.current_matches(tables.match_docs(spark, base)))


def core_lineups(spark: SparkSession, base: str, share: float = 0.5) -> DataFrame:
    """Players whom each team fields together in at least ``share`` of its matches of a season."""
    return lineups.core_lineups(ops.current_matches(tables.match_docs(spark, base)), share)


def player_impact(spark: SparkSession, base: str) -> DataFrame:
    """Goals per match that every player is worth to the team, over all seasons and clubs."""
    return impact.player_impact(ops.current_matches(tables.match_docs(spark, base)))


def live_table_stream(
    spark: SparkSession, base: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = "match_docs.parquet",
) -> DataFrame:
    """League tables from match results read as a stream; run again with the same folder to resume.

    The stream keeps the newest document of every match, so corrected results
    replace earlier ones in whatever order they arrive.
    """
    root = out_root or job_dir(spark, "live_table")
    docs = tables.read_table_stream(spark, base, file_glob, schemas.MATCH_DOC, max_files_per_trigger)
    newest = docs.groupBy("match_id").agg(ops.newest(*ops.MATCH_FIELDS).alias("m"))
    path = os.path.join(root, "matches")
    rs.run_to_end(rs.start_upserts(newest, path, os.path.join(root, "_checkpoint")))
    return ops.live_table(rs.read_upserts(spark, path, ["match_id"]).select("match_id", "m.*"))
