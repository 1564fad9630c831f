"""What each player is worth to the team in goals per match: a ridge regression over line-ups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.matches import has_result
from matchday.session import materialize

FULL_MATCH = 90
IMPACTS = "player_id long, matches long, minutes long, impact double"
# Players are numbered within this many groups at once.
GROUPS = 64


def appearances(matches: DataFrame) -> DataFrame:
    """match_id, margin (of the home team), player_id, minutes and share for every player of a match with a result.

    A full match is a share of 1 for the home team and -1 for the away team. A match
    that names no player keeps one row without any.
    """
    at_home, away = (F.col("p.team_id") == F.col(f"{side}.id") for side in ("home", "away"))
    counted = matches.filter(has_result() & (F.col("home.id") != F.col("away.id")))
    played = F.filter("players", lambda p: (p["minutes"] > 0) & p["player_id"].isNotNull() & (
        (p["team_id"] == F.col("home.id")) | (p["team_id"] == F.col("away.id"))))
    entries = counted.select(
        "match_id", "home", "away", (F.col("home.goals") - F.col("away.goals")).cast("double").alias("margin"),
        F.explode_outer(played).alias("p"))
    signed = F.when(at_home, F.col("p.minutes")).when(away, -F.col("p.minutes"))
    return entries.groupBy("match_id", "margin", F.col("p.player_id").alias("player_id")).agg(
        F.sum(F.col("p.minutes").cast("long")).alias("minutes"), (F.sum(signed) / FULL_MATCH).alias("share"))


def margins_by_player(line_ups: DataFrame, impacts: np.ndarray) -> np.ndarray:
    """For each player, the sum over matches of the share times the margin that ``impacts`` add up to."""
    known = line_ups.sparkSession.sparkContext.broadcast(impacts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value))
        for batch in batches:
            places, shares = (batch.column(name).flatten().to_numpy() for name in ("places", "shares"))
            match = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("places")))
            margins = np.bincount(match, shares * known.value[places], len(batch))
            total += np.bincount(places, shares * margins[match], len(total))
        held = np.flatnonzero(total)
        yield pa.record_batch({"place": pa.array(held, pa.int32()), "value": pa.array(total[held])})

    sums = line_ups.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    known.unpersist()
    out = np.zeros(len(impacts))
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out


def player_impact(matches: DataFrame, penalty: float = 100.0, tolerance: float = 1e-8) -> DataFrame:
    """Goals per match that each player adds to the team's margin, team-mates and opponents taken into account.

    The impacts and one home advantage minimise the squared errors of all margins plus
    ``penalty`` times the squared impacts, which draws players with few minutes towards 0.
    Conjugate gradients find them to within ``tolerance``. Each step passes over the line-ups in
    Spark; the driver and the tasks hold one number for each player, not for each match.
    """
    spark = matches.sparkSession
    entries = materialize(appearances(matches))
    total = entries.select("match_id", "margin").distinct().agg(F.count("*").alias("matches"), F.avg("margin").alias("margin")).first()
    players = entries.filter("player_id IS NOT NULL").groupBy("player_id").agg(
        F.count("*").alias("matches"), F.sum("minutes").alias("minutes"), F.sum("share").alias("shares"),
        F.sum(F.col("share") * F.col("margin")).alias("margins"))
    group = F.pmod(F.xxhash64("player_id"), F.lit(GROUPS))
    number = F.row_number().over(Window.partitionBy(group).orderBy("player_id")) - 1
    players = materialize(players.withColumn("place", (number * GROUPS + group).cast("int")))
    sums = players.select("place", "shares", "margins").toArrow()
    if not len(sums):
        return spark.createDataFrame([], IMPACTS)
    places = sums["place"].to_numpy()
    shares, left = np.zeros((2, places.max() + 1))
    shares[places] = sums["shares"].to_numpy()
    # The home advantage is the mean of what the impacts leave, so all sums are taken around the mean.
    left[places] = sums["margins"].to_numpy() - sums["shares"].to_numpy() * total.margin
    line_ups = materialize(entries.join(players.select("player_id", "place"), "player_id").groupBy("match_id").agg(
        F.collect_list(F.struct("place", "share")).alias("p")).select(F.col("p.place").alias("places"), F.col("p.share").alias("shares")))

    impacts, step = np.zeros(len(left)), left.copy()
    # The penalty bounds the curvature from below, so what is left over it bounds the error.
    while (size := left @ left) > (tolerance * penalty) ** 2:
        change = margins_by_player(line_ups, step) - shares * (shares @ step) / total.matches + penalty * step
        length = size / (step @ change)
        impacts += length * step
        left -= length * change
        step = left + left @ left / size * step
    found = spark.createDataFrame(pa.table({"place": pa.array(places), "impact": pa.array(impacts[places])}))
    return players.join(found, "place").select("player_id", "matches", "minutes", "impact")
