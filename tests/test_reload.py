import os

import pytest

from matchday.plans import players as player_jobs
from matchday.plans import reload as jobs
from matchday.plans.standings import current_standings
from matchday.plans.validate import ValidationError
from matchday.sources import store
from tests.helpers import assert_same_rows
from tests.standings_fixtures import day, doc, entry, frame


def test_reload_twice_gives_same_tables(spark, sf0001, scratch):
    first = sorted(tuple(r) for r in jobs.reload_tables(spark, sf0001, scratch).collect())
    tables1 = {t: store.read_current(spark, scratch, t).collect() for t in ("standings", "players", "accounts")}
    second = sorted(tuple(r) for r in jobs.reload_tables(spark, sf0001, scratch).collect())
    assert first == second
    for t, rows in tables1.items():
        assert_same_rows(store.read_current(spark, scratch, t).collect(), rows)
    counts = dict(first)
    assert counts["standings"] == current_standings(spark, sf0001).count()
    assert counts["players"] == player_jobs.players(spark, sf0001).count()
    assert counts["accounts"] == spark.read.parquet(os.path.join(sf0001, "accounts.parquet")).count()


def test_reload_fails_without_valid_standings_and_keeps_old_tables(spark, sf0001, scratch):
    jobs.reload_tables(spark, sf0001, scratch)
    before = store.current_versions(spark, scratch).collect()
    bad = os.path.join(scratch, "bad_inputs")
    for name in ("player_pages", "squad_csv_lines", "accounts"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(bad, f"{name}.parquet"))
    frame(spark, [doc(9, day(0), 1, 2021, [[entry(1, 1, "X", 1)]], errors=["outage"])]).write.parquet(
        os.path.join(bad, "standings_docs.parquet")
    )
    with pytest.raises(ValidationError):
        jobs.reload_tables(spark, bad, scratch)
    assert sorted(map(tuple, store.current_versions(spark, scratch).collect())) == sorted(map(tuple, before))


def test_table_create_append(spark, sf0001, scratch):
    name = "standings_append_test"
    location = os.path.join(scratch, name)
    once = jobs.table_create_append(spark, sf0001, location, name).count()
    twice = jobs.table_create_append(spark, sf0001, location, name).count()
    assert twice == 2 * once and once == current_standings(spark, sf0001).count()
