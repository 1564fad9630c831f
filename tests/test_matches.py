import datetime as dt

from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import matches as ops
from matchday.operators import players as player_ops
from matchday.operators import standings as standings_ops
from matchday.plans import matches as jobs
from matchday.sources import tables
from tests.helpers import assert_same_rows

T = dt.datetime(2021, 9, 1, 15, 0)


def day(n):
    return T + dt.timedelta(days=n)


def match(fetch_id, match_id, kickoff, status, home, away, goals=(None, None), players=(), fetched=None):
    return (fetch_id, fetched or day(fetch_id), match_id, 1, 2021, 1, kickoff, status,
            (home, f"T{home} ", goals[0]), (away, f"T{away}", goals[1]), list(players))


# Invented matches of four teams.
DOCS = [
    match(1, 1, day(0), "FT", 50, 51, (3, 0), [(50, 7, 90), (51, 8, 0)]),
    match(2, 1, day(0), "FT", 50, 51, (2, 1), [(50, 7, 90), (51, 8, None)]),      # corrected score
    match(2, 1, day(0), "FT", 50, 51, (2, 1), [(50, 7, 90), (51, 8, None)]),      # saved twice
    match(3, 2, day(1), "FT", 52, 50, (1, 1), [(52, 8, 45)]),
    match(4, 3, day(9), "NS", 51, 50),
    match(5, 4, day(8), "NS", 50, 52),
    match(6, 5, None, "PST", 52, 51),
    match(7, 6, day(2), "NS", 53, 51),                                            # never got its result
    match(8, 7, day(3), "FT", 51, 52, (0, 4), [(51, 8, 10), (52, 7, 20)]),
]


def docs(spark, rows=DOCS):
    return spark.createDataFrame(rows, schemas.MATCH_DOC)


def test_live_table_uses_the_newest_document(spark):
    got = ops.live_table(ops.current_matches(docs(spark))).select(
        "team_id", "rank", "played", "win", "draw", "loss", "goals_for", "goals_against", "points")
    assert sorted(map(tuple, got.collect())) == [
        (50, 2, 2, 1, 1, 0, 3, 2, 4), (51, 4, 2, 0, 0, 2, 1, 6, 0), (52, 1, 2, 1, 1, 0, 5, 1, 4),
        (53, 3, 0, 0, 0, 0, 0, 0, 0)]


def test_next_match_of_each_fan(spark):
    fans = spark.createDataFrame([
        (1, "a", "p", "A", "A", 50, "user"), (1, "a", "p", "A", "A", 50, "user"), (2, "b", "p", "B", "B", 51, "user"),
        (3, "c", "p", "C", "C", 53, "user"), (4, "d", "p", "D", "D", -1, "user")], schemas.ACCOUNT)
    got = ops.favourite_team_next_match(fans, ops.current_matches(docs(spark)), F.lit(day(5)))
    assert sorted((r.user_id, r.match_id, r.venue, r.opponent_id, r.opponent) for r in got.collect()) == [
        (1, 4, "home", 52, "T52"), (2, 3, "home", 50, "T50")]


def test_previews_tell_ranks_meetings_and_injuries(spark):
    standings = spark.createDataFrame([(1, 2021, 50, 1), (1, 2021, 51, 4)], "league_id int, season int, team_id long, rank int")
    injured = spark.createDataFrame([(2021, 51, "b"), (2021, 51, None), (2021, 51, "B"), (2020, 50, "x")], "season int, team_id long, name string")
    got = ops.match_previews(ops.current_matches(docs(spark)), F.lit(day(5)), standings, injured)
    assert sorted(tuple(r) for r in got.collect()) == [
        (3, 1, day(9), 51, 50, 4, 1, 1, 0, 0, 1, ["B", "b"], []), (4, 1, day(8), 50, 52, 1, None, 1, 0, 1, 0, [], [])]


def test_results_check_reports_each_wrong_number(spark):
    names = [n for n, _ in schemas.STANDINGS_COLUMNS]
    row = dict.fromkeys(names, 0) | {"league_id": 1, "season": 2021, "team_id": 50, "team": "T50"}
    row |= {"played": 2, "win": 1, "draw": 1, "goals_for": 3, "goals_against": 2, "points": 5, "home_played": 1,
            "home_win": 1, "home_goals_for": 2, "home_goals_against": None, "away_played": 1, "away_draw": 1,
            "away_goals_for": 1, "away_goals_against": 1}
    table = spark.createDataFrame([tuple(row[n] for n in names)], schemas.columns_schema(schemas.STANDINGS_COLUMNS))
    fetched = spark.createDataFrame([(1, 2021, day(2))], "league_id int, season int, fetched_at timestamp")
    got = ops.results_check(table, fetched, ops.current_matches(docs(spark)))
    assert sorted((r.measure, r.feed_value, r.results_value) for r in got.collect()) == [
        ("home_goals_against", None, 1), ("points", 5, 4)]


def test_transfers_list_clubs_by_first_appearance(spark):
    columns = schemas.columns_schema(schemas.PLAYER_COLUMNS)
    rows = [(2021, team, pid, f"P{pid}", None, 1, minutes, None, *[0] * 9)
            for pid, team, minutes in [(7, 50, 90), (7, 52, 20), (7, 49, 0), (8, 51, 10), (8, 52, 45), (9, 50, 1)]]
    got = player_ops.player_transfers(
        spark.createDataFrame(rows, columns), ops.first_appearances(ops.current_matches(docs(spark))))
    assert {r.player_id: (r.name, r.clubs, r.first_appearances) for r in got.collect()} == {
        7: ("P7", [50, 52, 49], [day(0), day(3), None]), 8: ("P8", [52, 51], [day(1), day(3)])}


def test_league_strength_skips_missing_values(spark):
    rows = spark.createDataFrame(
        [(1, 2021, 2, 6, 3), (1, 2021, 2, 2, None), (1, 2021, 1, None, None), (2, 2021, None, None, None)],
        "league_id int, season int, played int, points int, goals_diff int")
    got = {r.league_id: tuple(r)[2:] for r in standings_ops.league_strength(rows).collect()}
    assert got == {1: (3, 5 / 3, 2.0, 4, 0.0, 0), 2: (1, None, None, None, None, None)}


def test_live_table_stream_resumes_and_ignores_order(spark, scratch, sf0001):
    saved = tables.match_docs(spark, sf0001)
    source, out = f"{scratch}/in", f"{scratch}/out"
    late, early = saved.filter("fetch_id % 2 = 0"), saved.filter("fetch_id % 2 = 1")
    late.coalesce(1).write.parquet(source)
    jobs.live_table_stream(spark, source, out, file_glob="*.parquet")
    early.coalesce(1).write.mode("append").parquet(source)
    got = jobs.live_table_stream(spark, source, out, file_glob="*.parquet")
    assert_same_rows(got.collect(), ops.live_table(ops.current_matches(saved)).collect())


def test_live_table_stream_reads_documents_saved_in_a_folder(spark, scratch, sf0001):
    tables.match_docs(spark, sf0001).repartition(3).write.parquet(tables.table_path(scratch, "match_docs"))
    assert_same_rows(jobs.live_table_stream(spark, scratch).collect(), jobs.live_table_stream(spark, sf0001).collect())
