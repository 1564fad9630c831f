"""Models learned from earlier seasons: final rank, relegation risk, playing position.

All models are Spark ML estimators trained on DataFrames, so fitting is a
distributed aggregation. They are scored by a plain expression of their
weights, which needs neither vectors nor the model in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, StandardScalerModel, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import POSITION_GROUPS, position_group

LEAGUE_SEASON = ["league_id", "season"]
SNAPSHOT_FEATURES = ["ppg", "gd_per_game", "played_share", "rank_share", "ppg_x_share"]

FINAL_RANKS = (
    "league_id int, season int, team_id long, team string, current_rank int, points int, played int, "
    "predicted_points double, predicted_rank int"
)
RELEGATION_RISKS = (
    "league_id int, season int, team_id long, team string, rank int, points int, played int, "
    "relegation_probability double"
)


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def season_lengths(standings: DataFrame) -> DataFrame:
    """Teams, games per team and completeness of every league-season's current table."""
    return standings.groupBy(*LEAGUE_SEASON).agg(
        F.count(F.lit(1)).alias("teams"),
        F.min("played").alias("min_played"),
        F.max("played").alias("max_played"),
        F.count(F.when(F.col("played").isNull(), 1)).alias("null_played"),
    ).select(
        *LEAGUE_SEASON, "teams", (2 * (F.col("teams") - 1)).alias("games"),
        ((F.col("null_played") == 0) & (F.col("min_played") == 2 * (F.col("teams") - 1))
         & (F.col("max_played") == 2 * (F.col("teams") - 1))).alias("complete"),
    )


def snapshot_features(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Features of a team's record at a snapshot, relative to its season's length."""
    joined = rows.join(lengths, LEAGUE_SEASON)
    share = _ratio(F.col("played"), F.col("games"))
    return joined.select(
        "*",
        _ratio(F.col("points"), F.col("played")).alias("ppg"),
        _ratio(F.col("goals_for") - F.col("goals_against"), F.col("played")).alias("gd_per_game"),
        share.alias("played_share"),
        _ratio(F.col("rank"), F.col("teams")).alias("rank_share"),
        (_ratio(F.col("points"), F.col("played")) * share).alias("ppg_x_share"),
    ).dropna(subset=SNAPSHOT_FEATURES)


def training_snapshots(history: DataFrame, standings: DataFrame, min_share: float = 0.2,
                       max_share: float = 0.9) -> DataFrame:
    """Mid-season snapshots of completed seasons with their final outcome.

    Columns added: final_rank, final_ppg (points per game of the final table).
    """
    lengths = season_lengths(standings)
    complete = lengths.filter("complete")
    final = standings.join(complete.select(*LEAGUE_SEASON), LEAGUE_SEASON).select(
        *LEAGUE_SEASON, "team_id", F.col("rank").alias("final_rank"),
        _ratio(F.col("points"), F.col("played")).alias("final_ppg"),
    )
    mid = snapshot_features(history, lengths).filter(
        F.col("played_share").between(min_share, max_share)
    )
    return mid.join(final, [*LEAGUE_SEASON, "team_id"]).dropna(subset=["final_rank", "final_ppg"])


def _features() -> list:
    return [
        VectorAssembler(inputCols=SNAPSHOT_FEATURES, outputCol="raw_features", handleInvalid="skip"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def _linear(names: list[str], scaler: StandardScalerModel, weights: Iterable[float], intercept: float) -> Column:
    """A linear model over scaled columns as a plain expression."""
    terms = [
        (F.col(name) - float(mean)) * float(weight / spread if spread else 0.0)
        for name, mean, spread, weight in zip(names, scaler.mean, scaler.std, weights)]
    return reduce(add, terms, F.lit(float(intercept)))


def weighted_sum(model: PipelineModel) -> Column:
    """What a linear model of ``SNAPSHOT_FEATURES`` gives for a row, on the scale of its weights."""
    _, scaler, linear = model.stages
    return _linear(SNAPSHOT_FEATURES, scaler, linear.coefficients, linear.intercept)


def fit_final_points(training: DataFrame) -> PipelineModel:
    """Linear model of a team's final points per game from a mid-season record."""
    model = LinearRegression(featuresCol="features", labelCol="final_ppg", predictionCol="pred_ppg",
                             regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[*_features(), model]).fit(training)


def forecast_final_rank(model: PipelineModel, current: DataFrame, standings: DataFrame) -> DataFrame:
    """Predicted final points and rank of every team of the seasons still in progress."""
    lengths = season_lengths(standings)
    open_seasons = lengths.filter(~F.col("complete")).select(*LEAGUE_SEASON)
    rows = snapshot_features(current.join(open_seasons, LEAGUE_SEASON), lengths)
    scored = rows.withColumn("pred_ppg", weighted_sum(model))
    remaining = F.greatest(F.col("games") - F.col("played"), F.lit(0))
    projected = (F.col("points") + F.col("pred_ppg") * remaining).alias("predicted_points")
    scored = scored.select(*LEAGUE_SEASON, "team_id", "team", "rank", "points", "played", projected)
    w = Window.partitionBy(*LEAGUE_SEASON).orderBy(F.desc("predicted_points"), "rank", "team_id")
    return scored.select(
        *LEAGUE_SEASON, "team_id", "team", F.col("rank").alias("current_rank"), "points", "played",
        F.round("predicted_points", 2).alias("predicted_points"),
        F.row_number().over(w).cast("int").alias("predicted_rank"),
    )


def fit_relegation(training: DataFrame, zone_start: int = 18) -> PipelineModel:
    """Logistic model of finishing at or below ``zone_start`` from a mid-season record."""
    labelled = training.withColumn("relegated", (F.col("final_rank") >= zone_start).cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="relegated", regParam=0.01,
                               probabilityCol="probability")
    return Pipeline(stages=[*_features(), model]).fit(labelled)


def relegation_chance(model: PipelineModel) -> Column:
    return 1 / (1 + F.exp(-weighted_sum(model)))


def relegation_risk(model: PipelineModel, current: DataFrame, standings: DataFrame) -> DataFrame:
    """Chance of each team of a season in progress to finish in the relegation zone."""
    lengths = season_lengths(standings)
    open_seasons = lengths.filter(~F.col("complete")).select(*LEAGUE_SEASON)
    rows = snapshot_features(current.join(open_seasons, LEAGUE_SEASON), lengths)
    return rows.select(
        *LEAGUE_SEASON, "team_id", "team", "rank", "points", "played",
        F.round(relegation_chance(model), 4).alias("relegation_probability"),
    )


PLAYER_FEATURES = [
    "minutes_per_game", "shots_p90", "goals_p90", "conceded_p90", "assists_p90", "passes_p90",
    "key_passes_p90", "accuracy", "cards_p90",
]


def player_features(players: DataFrame) -> DataFrame:
    """Per-90-minute rates of all players, 0 without minutes, with their position group."""
    def p90(column: str) -> Column:
        return _ratio(F.col(column) * 90, F.col("minutes"))

    return players.select(
        "season", "team_id", "player_id", "name", "position", "minutes",
        position_group(F.col("position")).alias("position_group"),
        _ratio(F.col("minutes"), F.col("played")).alias("minutes_per_game"),
        p90("shots").alias("shots_p90"), p90("goals").alias("goals_p90"),
        p90("goals_conceded").alias("conceded_p90"), p90("assists").alias("assists_p90"),
        p90("passes").alias("passes_p90"), p90("key_passes").alias("key_passes_p90"),
        F.col("accuracy").cast("double").alias("accuracy"),
        _ratio((F.col("yellow_cards") + F.col("red_cards")) * 90, F.col("minutes")).alias("cards_p90"),
    ).fillna(0.0, subset=PLAYER_FEATURES)


def fit_positions(known: DataFrame) -> PipelineModel:
    """Multinomial logistic model of the position group from playing statistics."""
    stages = [
        StringIndexer(inputCol="position_group", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=PLAYER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=0.001, maxIter=200),
    ]
    return Pipeline(stages=stages).fit(known)


def predict_positions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted position group and its probability for each row."""
    indexer, _, scaler, logistic = model.stages
    scores = [
        F.struct(_linear(PLAYER_FEATURES, scaler, weights, intercept).alias("score"), F.lit(label).alias("label"))
        for label, weights, intercept in zip(indexer.labels, logistic.coefficientMatrix.toArray(), logistic.interceptVector)]
    scored = rows.withColumn("scores", F.array(*scores)).withColumn("best", F.array_max("scores"))
    against_best = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best.score")))
    return scored.select(
        "season", "team_id", "player_id", "name", "position",
        F.col("best.label").alias("predicted_position"),
        F.round(1 / against_best, 4).alias("confidence"),
    )
