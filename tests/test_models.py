import os

from pyspark.sql import functions as F

from matchday.operators import forecast as ops
from matchday.plans import models as jobs
from matchday.plans import players as player_jobs
from matchday.plans.standings import current_standings, snapshot_history


def _split_by_season(training):
    seasons = sorted(r.season for r in training.select("season").distinct().collect())
    held = seasons[-2:]
    return training.filter(~F.col("season").isin(held)), training.filter(F.col("season").isin(held))


def test_final_points_model_beats_the_mean_on_held_out_seasons(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    standings = current_standings(spark, base)
    training = ops.training_snapshots(snapshot_history(spark, base), standings).cache()
    train, test = _split_by_season(training)
    model = ops.fit_final_points(train)
    rmse = test.select(F.sqrt(F.avg((F.col("final_ppg") - ops.weighted_sum(model)) ** 2))).first()[0]
    mean = train.agg(F.avg("final_ppg")).first()[0]
    baseline = test.select(F.sqrt(F.avg((F.col("final_ppg") - mean) ** 2))).first()[0]
    assert rmse < 0.6 * baseline


def test_relegation_model_ranks_held_out_teams(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    standings = current_standings(spark, base)
    training = ops.training_snapshots(snapshot_history(spark, base), standings).cache()
    train, test = _split_by_season(training)
    model = ops.fit_relegation(train)
    scored = test.select((F.col("final_rank") >= 18).alias("relegated"), ops.relegation_chance(model).alias("chance")).collect()
    down, up = ([row.chance for row in scored if row.relegated == side] for side in (True, False))
    assert sum(a > b for a in down for b in up) > 0.8 * len(down) * len(up)


def test_seasons_in_progress_are_scored_and_none_without_a_past(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    risks, ranks = jobs.relegation_risk(spark, base).collect(), jobs.final_rank_forecast(spark, base).collect()
    assert risks and {(r.league_id, r.season, r.team_id) for r in risks} == {(r.league_id, r.season, r.team_id) for r in ranks}
    assert all(0 <= r.relegation_probability <= 1 for r in risks)
    last, first = (min(risks, key=lambda r: sign * r.points / r.played) for sign in (1, -1))
    assert last.relegation_probability > first.relegation_probability
    assert sorted(r.predicted_rank for r in ranks if r.league_id == ranks[0].league_id) == list(range(1, 21))
    young = os.path.join(data_root, "sf0.001")
    assert jobs.relegation_risk(spark, young).collect() == jobs.final_rank_forecast(spark, young).collect() == []


def test_position_model_beats_majority_class_on_held_out_players(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = player_jobs.json_players(spark, base)
    known = ops.player_features(rows).filter(F.col("position_group").isNotNull()).cache()
    train, test = known.randomSplit([0.7, 0.3], seed=7)
    model = ops.fit_positions(train)
    predicted = ops.predict_positions(model, test.drop("position_group")).join(
        test.select("season", "team_id", "player_id", "position_group"), ["season", "team_id", "player_id"]
    )
    by_library = {(r.season, r.team_id, r.player_id): (model.stages[0].labels[int(r.prediction)], max(r.probability))
                  for r in model.transform(test.drop("position_group")).collect()}
    for r in predicted.collect():
        position, chance = by_library[r.season, r.team_id, r.player_id]
        assert r.predicted_position == position and abs(r.confidence - chance) < 1e-4
    accuracy = predicted.select(F.avg((F.col("predicted_position") == F.col("position_group")).cast("double"))).first()[0]
    majority = test.groupBy("position_group").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.1
