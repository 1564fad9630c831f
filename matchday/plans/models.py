"""Jobs that learn from past seasons and score the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import forecast as ops
from matchday.plans import players as player_jobs
from matchday.plans.standings import current_standings, snapshot_history
from matchday.session import shared_dir


def _materialized(df: DataFrame) -> DataFrame:
    """Cut the lineage of a training set: fitting passes over it several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def final_rank_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Final rank of every team of the seasons in progress, from a model of completed seasons.

    Empty while no season is complete, as there is nothing to learn from.
    """
    standings = current_standings(spark, base)
    training = _materialized(ops.training_snapshots(snapshot_history(spark, base), standings))
    if training.isEmpty():
        return spark.createDataFrame([], ops.FINAL_RANKS)
    model = ops.fit_final_points(training)
    return ops.forecast_final_rank(model, standings, standings)


def relegation_risk(spark: SparkSession, base: str, zone_start: int = 18) -> DataFrame:
    """Chance of relegation of every team of the seasons in progress; empty while no season is complete."""
    standings = current_standings(spark, base)
    training = _materialized(ops.training_snapshots(snapshot_history(spark, base), standings))
    if training.isEmpty():
        return spark.createDataFrame([], ops.RELEGATION_RISKS)
    model = ops.fit_relegation(training, zone_start)
    return ops.relegation_risk(model, standings, standings)


def player_position_fill(spark: SparkSession, base: str) -> DataFrame:
    """Predicted position group of players whose position is missing or unknown.

    Trained on players with a known position group from both player sources;
    players without minutes are not learned from, and get the most likely group
    for what is known of them.
    """
    cols = [c for c in player_jobs.csv_players(spark, base).columns]
    rows = player_jobs.json_players(spark, base).unionByName(player_jobs.csv_players(spark, base).select(*cols))
    features = _materialized(ops.player_features(rows))
    model = ops.fit_positions(features.filter(F.col("position_group").isNotNull() & (F.col("minutes") > 0)))
    return ops.predict_positions(model, features.filter(F.col("position_group").isNull()))
