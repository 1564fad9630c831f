import pytest
from pyspark.sql import functions as F

from matchday.operators import standings as ops
from matchday.plans import sql as reference_sql
from matchday.plans import standings as jobs
from matchday.plans.validate import ValidationError
from matchday.sources import standings as feed
from tests.helpers import assert_same_rows, duckdb_rows
from tests.standings_fixtures import day, doc, entry, frame, side


def test_current_snapshot_is_newest_valid_by_fetch_time(spark):
    old = [entry(1, 10, "Old", 3)]
    new = [entry(1, 10, " New Name  ", 6), entry(2, 11, "Other", 1)]
    docs = frame(spark, [
        doc(1, day(0), 100, 2021, [old]),
        doc(3, day(5), 100, 2021, [new]),          # newest valid snapshot
        doc(3, day(5), 100, 2021, [new]),          # re-saved copy
        doc(2, day(9), 100, 2021, [old], errors=["rate limit"]),  # failed fetch
        doc(4, day(9), 100, 2021, [], response=False),            # empty response
        doc(5, day(3), 100, 2021, [old]),          # stored late, older by time
    ])
    rows = feed.standings(docs).orderBy("team_id").collect()
    assert [(r.team_id, r.team, r.points) for r in rows] == [(10, "New Name", 6), (11, "Other", 1)]


def test_fetch_time_ties_go_to_larger_fetch_id(spark):
    docs = frame(spark, [
        doc(7, day(1), 100, 2021, [[entry(1, 10, "Seven", 7)]]),
        doc(8, day(1), 100, 2021, [[entry(1, 10, "Eight", 8)]]),
    ])
    assert [r.team for r in feed.standings(docs).collect()] == ["Eight"]


def test_only_first_group_and_nulls_kept(spark):
    g1 = [entry(1, 10, "A", 3, home=None, away=None)]
    g1[0] = g1[0][:9] + (None, None, None)
    g2 = [entry(1, 20, "B", 3)]
    docs = frame(spark, [doc(1, day(0), 200, 2020, [g1, g2])])
    rows = feed.standings(docs).collect()
    assert len(rows) == 1 and rows[0].team_id == 10
    assert rows[0].home_played is None and rows[0].away_goals_for is None and rows[0].played == 2


def test_snapshot_history_and_rank_changes_place_late_documents_by_time(spark):
    docs = frame(spark, [
        doc(1, day(0), 100, 2021, [[entry(2, 10, "A", 3), entry(1, 11, "B", 4)]]),
        doc(3, day(2), 100, 2021, [[entry(1, 10, "A", 9), entry(2, 11, "B", 5)]]),
        doc(2, day(1), 100, 2021, [[entry(1, 10, "A", 6), entry(2, 11, "B", 4)]]),  # stored late
    ])
    history = ops.snapshot_history(feed.snapshot_entries(docs))
    changes = ops.rank_changes(history).filter(F.col("team_id") == 10).orderBy("fetched_at").collect()
    assert [(c.fetch_id, c.prev_rank, c.rank, c.rank_change, c.points_gained) for c in changes] == [
        (2, 2, 1, 1, 3), (3, 1, 1, 0, 3),
    ]


def test_standings_checks(spark):
    bad_split = entry(1, 10, "A", 4, all_=side(2, 1, 1, 0, 3, 1), home=side(1, 1, 0, 0, 2, 0), away=side(1, 0, 0, 1, 1, 1))
    bad_points = entry(2, 11, "B", 5, all_=side(2, 1, 1, 0, 3, 1))
    missing = entry(3, 12, "C", 4)
    missing = missing[:8] + (None,) + missing[9:]
    docs = frame(spark, [doc(1, day(0), 100, 2021, [[bad_split, bad_points, missing]])])
    got = {(r.team_id, r.check_name) for r in ops.standings_checks(feed.snapshot_entries(docs)).collect()}
    assert got == {(10, "split"), (11, "points"), (12, "missing")}


def test_zones_use_feed_rank(spark):
    ranks = [4, 5, 6, 7, 8, 17, 18, None]
    docs = frame(spark, [doc(1, day(0), 100, 2021, [[entry(r, 100 + i, f"T{i}", 1) for i, r in enumerate(ranks)]])])
    zones = ops.qualification_zones(feed.standings(docs)).collect()
    assert [(z.rank, z.zone) for z in zones] == [
        (4, "champions"), (5, "europa"), (6, "europa"), (7, "conference"), (18, "relegation"),
    ]


def test_team_stats_divides_each_slice_by_its_own_games(spark):
    e = entry(1, 50, "T", 52, all_=side(21, 17, 1, 3, 53, 13), home=side(10, 8, 1, 1, 31, 6),
              away=side(11, 9, 0, 2, 22, 7))
    docs = frame(spark, [doc(1, day(0), 100, 2021, [[e]])])
    s = ops.team_stats(feed.standings(docs)).first()
    assert (s.win_pct, s.goals_for_per_game, s.goals_against_per_game) == (80.95, 2.52, 0.62)
    assert (s.home_win_pct, s.home_goals_for_per_game, s.home_goals_against_per_game) == (80.0, 3.1, 0.6)
    assert (s.away_win_pct, s.away_goals_for_per_game, s.away_goals_against_per_game) == (81.82, 2.0, 0.64)
    c = ops.team_stats_away_compat(feed.standings(docs)).first()
    assert (c.away_win_pct, c.away_goals_for_per_game, c.away_goals_against_per_game) == (90.0, 2.2, 0.7)


def test_form_points_and_rank(spark):
    docs = frame(spark, [doc(1, day(0), 100, 2021, [[
        entry(1, 10, "A", 3, form="WWDLW"), entry(2, 11, "B", 3, form="WWWWD"),
        entry(3, 12, "C", 3, form="DDLLW"), entry(4, 13, "D", 3, form=None), entry(5, 14, "E", 3, form="WWDLW"),
    ]])])
    current = feed.current_documents(docs).select("league_id", "season", F.explode(F.get("standings", 0)).alias("e"))
    got = {r.team_id: (r.form_points, r.form_rank) for r in ops.form_table(current).collect()}
    assert got == {10: (10, 2), 11: (13, 1), 12: (5, 4), 13: (None, None), 14: (10, 2)}


def test_ingest_refuses_input_without_valid_documents_and_keeps_old_table(spark, scratch):
    import os

    from matchday.sources import store

    good_dir, bad_dir, out = (os.path.join(scratch, d) for d in ("good", "bad", "out"))
    frame(spark, [doc(1, day(0), 100, 2021, [[entry(1, 10, "A", 3)]])]).write.parquet(
        os.path.join(good_dir, "standings_docs.parquet")
    )
    frame(spark, [doc(2, day(1), 100, 2021, [[entry(1, 10, "B", 3)]], errors=["down"])]).write.parquet(
        os.path.join(bad_dir, "standings_docs.parquet")
    )
    first = jobs.standings_ingest(spark, good_dir, out)
    assert [r.team for r in first.collect()] == ["A"]
    with pytest.raises(ValidationError):
        jobs.standings_ingest(spark, bad_dir, out)
    assert [r.team for r in store.read_current(spark, out, "standings").collect()] == ["A"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        ("standings_ingest", "current_standings"),
        ("league_table", "league_table"),
        ("team_stats", "team_stats"),
        ("team_stats_away_compat", "team_stats_away_compat"),
        ("qualification_zones", "qualification_zones"),
        ("season_champions", "season_champions"),
        ("home_advantage", "home_advantage"),
        ("team_list", "team_list"),
        ("zone_counts_by_team", "zone_counts_by_team"),
    ],
)
def test_reports_match_reference_sql(spark, data_root, name, query, sql, scratch):
    import os
    base = os.path.join(data_root, name)
    text = reference_sql.load(sql)
    if sql != "current_standings":
        text = reference_sql.with_current_standings(text)
    job = getattr(jobs, query)
    got = job(spark, base, scratch) if query == "standings_ingest" else job(spark, base)
    assert_same_rows(got.collect(), duckdb_rows(base, text))


def test_league_table_is_in_rank_order(spark, sf001):
    rows = jobs.league_table(spark, sf001).collect()
    keys = [(r.league_id, r.season, r.rank if r.rank is not None else 10**9, r.team_id) for r in rows]
    assert keys == sorted(keys)


def test_json_export_round_trip(spark, sf001, scratch):
    exported = jobs.standings_json_export(spark, sf001, scratch)
    flat = exported.select("league_id", "season", F.inline("teams"))
    want = jobs.current_standings(spark, sf001).select(
        "league_id", "season", "rank", "team_id", "team", "points", "played", "win", "draw", "loss",
        "goals_for", "goals_against",
    )
    assert_same_rows(flat.collect(), want.collect())
    for r in exported.collect():
        ranks = [t.rank for t in r.teams]
        assert ranks == sorted(ranks, key=lambda x: (x is None, x))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_reports_match_reference_sql(spark, data_root, name, scratch):
    import os

    base = os.path.join(data_root, name)
    history = jobs.standings_snapshots_flatten(spark, base, scratch)
    assert_same_rows(history.collect(), duckdb_rows(base, reference_sql.load("snapshot_history")))
    changes = jobs.rank_changes(spark, base)
    assert_same_rows(
        changes.collect(), duckdb_rows(base, reference_sql.with_history(reference_sql.load("rank_changes")))
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", ["form_table", "standings_validation"])
def test_document_reports_match_reference_sql(spark, data_root, name, query):
    import os

    base = os.path.join(data_root, name)
    assert_same_rows(getattr(jobs, query)(spark, base).collect(), duckdb_rows(base, reference_sql.load(query)))


def test_lookup_of_a_null_team_finds_none(spark, sf0001):
    from matchday.plans import standings as jobs

    assert jobs.team_lookup(spark, sf0001).count() > 0
    assert jobs.team_lookup(spark, sf0001, None).count() == 0
