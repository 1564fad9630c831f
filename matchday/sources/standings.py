"""Standings feed documents: validation, choice of the current snapshot, flattening.

A league-season is fetched many times. Each saved document is one snapshot;
the newest valid one by ``fetched_at`` (ties to the larger ``fetch_id``) is the
current table. Rank and points are the feed's own and are never recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import strip_outer_blanks

SIDES = {"": "all", "home_": "home", "away_": "away"}
SIDE_FIELDS = [
    ("played", "played"),
    ("win", "win"),
    ("draw", "draw"),
    ("loss", "lose"),
    ("goals_for", "goals.for"),
    ("goals_against", "goals.against"),
]


def _league(field: str) -> Column:
    """``response[0].league.<field>``, written so that Parquet reads only that field."""
    return F.get(F.col("response.league").getField(field), 0)


def is_valid(docs: DataFrame) -> Column:
    """A document is usable when it has no feed errors and a non-empty response."""
    usable = (F.size("errors") == 0) & (F.size(F.col("response.league.id")) > 0)
    return F.coalesce(usable, F.lit(False))


def document_heads(docs: DataFrame) -> DataFrame:
    """Valid documents' fetch, league and season only; the scan skips the payload."""
    return docs.filter(is_valid(docs)).select(
        "fetch_id",
        "fetched_at",
        _league("id").alias("league_id"),
        _league("season").alias("season"),
    )


def valid_documents(docs: DataFrame) -> DataFrame:
    """Valid documents with their league, season and standings groups."""
    return docs.filter(is_valid(docs)).select(
        "fetch_id",
        "fetched_at",
        _league("id").alias("league_id"),
        _league("season").alias("season"),
        _league("standings").alias("standings"),
    )


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """Documents held back: feed errors or an empty response, one row per fetch."""
    reason = F.when(F.size("errors") != 0, F.lit("errors")).otherwise(F.lit("empty_response"))
    return (
        docs.filter(~is_valid(docs))
        .select("fetch_id", "fetched_at", reason.alias("reason"))
        .dropDuplicates(["fetch_id"])
    )


def current_fetches(heads: DataFrame) -> DataFrame:
    """The fetch_id of the current snapshot of every league-season.

    A grouped ``max_by`` keeps a partial aggregate per task before the
    shuffle, so a league-season with very many snapshots or re-saved copies
    costs one small row per task, not one task holding all of them.
    """
    return (
        heads.groupBy("league_id", "season")
        .agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    )


def current_documents(docs: DataFrame) -> DataFrame:
    """One valid document per league-season, the current snapshot.

    The choice reads only the light columns; the nested payload is read
    again and kept only for the chosen fetches through a semi join, whose
    small side adaptive execution broadcasts after measuring it. Re-saved
    copies of the chosen fetch are collapsed to one.
    """
    chosen = current_fetches(document_heads(docs)).select("fetch_id")
    return valid_documents(docs).join(chosen, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])


def _entry_columns(entry: Column, prefix_sides: dict[str, str] = SIDES) -> list[Column]:
    out = [
        entry.getField("team").getField("id").alias("team_id"),
        entry.getField("rank").alias("rank"),
        strip_outer_blanks(entry.getField("team").getField("name")).alias("team"),
    ]
    for prefix, side in prefix_sides.items():
        for name, path in SIDE_FIELDS:
            value = entry.getField(side)
            for part in path.split("."):
                value = value.getField(part)
            out.append(value.alias(prefix + name))
    out.append(entry.getField("points").alias("points"))
    return out


def flatten_current(current: DataFrame) -> DataFrame:
    """One flat row per entry of the first group of each current document."""
    first_group = F.get(F.col("standings"), 0)
    exploded = current.select(
        "league_id", "season", F.explode(first_group).alias("e")
    )
    return exploded.select("league_id", "season", *_entry_columns(F.col("e"))).dropDuplicates(
        ["league_id", "season", "team_id"]
    )


def standings(docs: DataFrame) -> DataFrame:
    """The flat current standings table: one row per team per league-season."""
    return flatten_current(current_documents(docs))


def snapshot_entries(docs: DataFrame) -> DataFrame:
    """Every entry of every group of every valid document; see ``group_entries``."""
    return group_entries(valid_documents(docs))


def group_entries(valid: DataFrame) -> DataFrame:
    """Every entry of every group of the given valid documents.

    Columns: fetch_id, fetched_at, league_id, season, group_no (0-based) and
    the entry struct ``e``.
    """
    groups = valid.select(
        "fetch_id", "fetched_at", "league_id", "season",
        F.posexplode("standings").alias("group_no", "entries"),
    )
    return groups.select(
        "fetch_id", "fetched_at", "league_id", "season",
        F.col("group_no").cast("int").alias("group_no"),
        F.explode("entries").alias("e"),
    )
