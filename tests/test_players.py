import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import players as ops
from matchday.plans import players as jobs
from matchday.sources import player_pages as pages_src
from matchday.sources import squad_csv
from tests.helpers import assert_same_rows

T = dt.datetime(2021, 10, 1)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SQUAD_CSV_LINE)


GOOD = '7,"O\'Neil, Jr.","Ívoria",3,270,"Defender",4,1,0,2,100,3,20,1,0,50'


def test_csv_lines_parse_quotes_escapes_and_nulls(spark):
    rows = [
        ("squad_2021_50.csv", 1, GOOD),
        ("squad_2021_50.csv", 2, '8,"Say \\"Hi\\" \\\\ Bye",0,0,0,0,0,0,0,0,0,0,0,0,0,50'),
        ("squad_2021_50.csv", 3, '9,"Can0la",,1,2,"Attacker",1,1,1,1,1,1,1,1,1,50'),
        ("squad_2021_50.csv", 4, ""),
        ("squad_2021_50.csv", 5, '10,"X","Y",NaN,0,"Defender",0,0,0,0,0,0,0,0,0,50'),
        ("squad_2021_50.csv", 6, '11,"Trunc","Y",1,'),
        ("squad_2021_50.csv", 7, '12,"Seventeen","Y",1,2,"Defender",0,0,0,0,0,0,0,0,0,50,1'),
        ("squad_2021_50 (1).csv", 1, GOOD),
        ("squad_2021_51.csv", 1, '13,"Z","0",1,1,"0",1,1,1,1,1,1,1,1,1,51'),
    ]
    df = lines_frame(spark, rows)
    got = {r.player_id: r for r in squad_csv.player_rows(df).collect()}
    assert set(got) == {7, 8, 9, 13}
    assert got[7].name == "O'Neil, Jr." and got[7].nationality == "Ívoria" and got[7].season == 2021
    assert got[8].name == 'Say "Hi" \\ Bye' and got[8].nationality is None and got[8].position is None
    assert got[9].name == "Can0la" and got[9].nationality is None
    assert got[13].nationality == "0" and got[13].position == "0"
    bad = {(r.file_name, r.line_no) for r in squad_csv.malformed_lines(df).collect()}
    assert bad == {("squad_2021_50.csv", 5), ("squad_2021_50.csv", 6), ("squad_2021_50.csv", 7)}


def page(page_id, when, team, season, players, errors=None, results=None, body=None):
    if body is None:
        doc = {"get": "players", "parameters": {"season": str(season)}, "errors": errors if errors is not None else [],
               "results": len(players) if results is None else results, "response": players}
        if team is not None:
            doc["parameters"]["team"] = str(team)
        body = json.dumps(doc)
    return (page_id, when, body)


def player(pid, name, stats, injured=False, nationality="N"):
    return {"player": {"id": pid, "name": name, "nationality": nationality, "injured": injured}, "statistics": stats}


def stat(team, minutes=90, goals=None, position="Defender", league=1):
    return {"team": {"id": team}, "league": {"id": league}, "games": {"appearences": 1, "minutes": minutes, "position": position},
            "shots": {"total": None}, "goals": {"total": goals, "conceded": None, "assists": 0},
            "passes": {"total": 10, "key": None, "accuracy": 5}, "cards": {"yellow": 0, "red": None}}


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYER_PAGE)


def test_player_pages_parse_latest_page_wins_and_zero_fill(spark):
    rows = [
        page(1, T, 50, 2021, [player(1, "A", [stat(50, 90, 1)]), player(2, "B", [])]),
        page(2, T + dt.timedelta(days=2), 50, 2021, [player(1, "A", [stat(50, 180, 2)])]),
        page(2, T + dt.timedelta(days=2), 50, 2021, [player(1, "A", [stat(50, 180, 2)])]),  # stored twice
        page(3, T, None, 2021, [player(3, "C", [stat(60, 45), stat(50, 10)])]),  # team from first entry
        page(4, T, None, 2021, [player(4, "D", [])]),  # no team anywhere
        page(5, T, 50, 2021, [], errors={"token": "bad"}),
        (6, T, '{"get":"players","response":[{"player":'),  # truncated body
    ]
    parsed = pages_src.parse_bodies(pages_frame(spark, rows))
    got = {(r.team_id, r.player_id): r for r in pages_src.player_rows(parsed).collect()}
    assert set(got) == {(50, 1), (50, 2), (60, 3)}
    assert got[(50, 1)].minutes == 180 and got[(50, 1)].goals == 2
    b = got[(50, 2)]
    assert (b.played, b.minutes, b.shots, b.position) == (0, 0, 0, None)
    assert got[(60, 3)].minutes == 45
    assert [r.player_id for r in pages_src.players_without_team(parsed).collect()] == [4]
    assert {r.page_id: r.reason for r in pages_src.quarantined_pages(parsed).collect()} == {5: "error", 6: "invalid_json"}


def test_page_status(spark):
    rows = [
        page(1, T, 50, 2021, [player(1, "A", [stat(50)])]),
        page(2, T, 50, 2021, [], errors={"requests": "limit"}),
        page(3, T, 50, 2021, []),
        page(4, T, 50, 2021, [player(1, "A", [stat(50)])], results=3),
        page(5, T, None, 2021, [player(1, "A", [])]),
        (6, T, "{not json"),
        page(7, T, None, 2021, [player(1, "A", [stat(50)])]),
        page(7, T, None, 2021, [player(1, "A", [stat(50)])]),
    ]
    got = {r.page_id: r.status for r in pages_src.classify_pages(pages_frame(spark, rows)).collect()}
    assert got == {1: "ok", 2: "error", 3: "empty", 4: "count_mismatch", 5: "no_team", 6: "invalid_json", 7: "ok"}


def test_one_odd_value_costs_no_other(spark):
    def with_accuracy(pid, accuracy):
        row = player(pid, "A", [stat(50)])
        row["statistics"][0]["passes"]["accuracy"] = accuracy
        return row

    odd_page = page(1, T, 50, 2021, [with_accuracy(1, 3.5), with_accuracy(2, "77"), with_accuracy(3, "77%"),
                                     with_accuracy(4, 10**12), with_accuracy(5, 6)])
    no_parameters = json.loads(page(2, T, 50, 2021, [player(9, "B", [stat(60)])])[2]) | {"parameters": []}
    pages = pages_frame(spark, [odd_page, (2, T, json.dumps(no_parameters)), (3, T, odd_page[2] + " more"),
                                (4, T, odd_page[2] + "]"), (5, T, odd_page[2] + "," + odd_page[2])])
    got = {r.player_id: (r.team_id, r.accuracy) for r in pages_src.player_rows(pages_src.parse_bodies(pages)).collect()}
    assert got == {1: (50, 3), 2: (50, 77), 3: (50, 0), 4: (50, 0), 5: (50, 6), 9: (60, 5)}
    status = {r.page_id: r.status for r in pages_src.classify_pages(pages).collect()}
    assert status == {1: "ok", 2: "ok", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json"}


def test_missing_pages(spark):
    def numbered(page_id, team, number, total, players):
        body = json.loads(page(page_id, T, team, 2021, players)[2])
        body["parameters"]["page"] = str(number)
        return (page_id, T, json.dumps(body | {"paging": {"current": number, "total": total}}))

    pages = pages_frame(spark, [
        numbered(1, 50, 2, 3, [player(1, "A", [stat(50)])]),
        numbered(2, 51, 1, 1, [player(2, "B", [stat(51)])]),
        numbered(3, None, 1, 2, [player(3, "C", []), player(4, "D", [stat(52)])]),
        (4, T, "{broken"),
    ])
    wanted = spark.createDataFrame([(2021, 50), (2021, 51), (2021, 52), (2021, 53)], "season int, team_id long")
    got = pages_src.missing_pages(wanted, pages_src.saved_page_numbers(pages_src.parse_bodies(pages)))
    assert sorted(map(tuple, got.collect())) == [(2021, 50, 1), (2021, 50, 3), (2021, 52, 2), (2021, 53, 1)]


def test_injury_list_uses_latest_page(spark):
    rows = [
        page(1, T, 50, 2021, [player(1, "A", [stat(50)], injured=True), player(2, "B", [stat(50)], injured=True)]),
        page(2, T + dt.timedelta(days=1), 50, 2021, [player(1, "A", [stat(50)], injured=False)]),
    ]
    parsed = pages_src.parse_bodies(pages_frame(spark, rows))
    assert [r.player_id for r in pages_src.injured_players(parsed).collect()] == [2]


def players_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.columns_schema(schemas.PLAYER_COLUMNS))


def prow(season, team, pid, name="P", minutes=0, position="Defender", goals=0, shots=0):
    return (season, team, pid, name, "N", 1, minutes, position, shots, goals, 0, 0, 0, 0, 0, 0, 0)


def standings_frame(spark, rows):
    cols = "league_id int, season int, team_id bigint, team string"
    return spark.createDataFrame(rows, cols)


def test_players_table_prefers_pages_and_keeps_two_clubs(spark):
    json_rows = players_frame(spark, [prow(2021, 50, 1, "json", 10), prow(2021, 51, 1, "json51", 5)])
    csv_rows = players_frame(spark, [prow(2021, 50, 1, "csv", 99), prow(2021, 50, 2, "csv2", 3), prow(2021, 99, 3)])
    standings = standings_frame(spark, [(1, 2021, 50, "A"), (1, 2021, 51, "B")])
    got = {(r.team_id, r.player_id): r.name for r in ops.players_table(json_rows, csv_rows, standings).collect()}
    assert got == {(50, 1): "json", (51, 1): "json51", (50, 2): "csv2"}


def test_squad_report_groups_order_and_conversion(spark):
    players = players_frame(spark, [
        prow(2021, 50, 1, minutes=90, position="Attacker", goals=1, shots=3),
        prow(2021, 50, 2, minutes=90, position="Defender", goals=1, shots=0),
        prow(2021, 50, 3, minutes=100, position="Defender"),
        prow(2021, 50, 4, position="Coach"),
        prow(2021, 50, 5, position=None),
    ])
    standings = standings_frame(spark, [(1, 2021, 50, "A")])
    report = ops.squad_report(players, standings).collect()
    assert [(r.player_id, r.position_group, r.conversion_rate) for r in report] == [
        (3, "Defender", None), (2, "Defender", None), (1, "Attacker", 33.33),
    ]
    top = ops.squad_top_n(ops.squad_report(players, standings), 1).collect()
    assert sorted((r.position_group, r.player_id, r.slot) for r in top) == [("Attacker", 1, 1), ("Defender", 3, 1)]
    comp = ops.squad_composition(players).first()
    assert (comp.players, comp.defenders, comp.attackers, comp.other_position) == (5, 2, 1, 2)


def test_top_scorers_share_ranks(spark):
    players = players_frame(spark, [
        prow(2021, 50, 1, goals=5), prow(2021, 50, 2, goals=5), prow(2021, 51, 3, goals=3),
        prow(2021, 51, 1, goals=1), prow(2021, 51, 4, goals=0),
    ])
    standings = standings_frame(spark, [(1, 2021, 50, "A"), (1, 2021, 51, "B")])
    got = sorted((r.rank, r.player_id, r.team_id) for r in ops.top_scorers(players, standings, 3).collect())
    assert got == [(1, 1, 50), (1, 2, 50), (3, 3, 51)]


def test_csv_export_round_trips_through_the_parser(spark, sf001, scratch):
    from matchday.sources import store

    table = jobs.players(spark, sf001)
    jobs.players_csv_export(spark, sf001, scratch)
    path = store.current_versions(spark, scratch).filter("table_name = 'squad_files'").first().path
    written = spark.read.text(path)
    lines = written.select(
        F.concat(F.lit("squad_"), F.col("s").cast("string"), F.lit("_"), F.col("t").cast("string"),
                 F.lit(".csv")).alias("file_name"),
        F.lit(1).alias("line_no"),
        F.col("value").alias("line"),
    )
    # every line gets line_no 1; keys stay distinct because player ids differ within a file
    assert_same_rows(squad_csv.player_rows(lines).collect(), table.collect())


def test_csv_export_handles_awkward_text(spark):
    players = players_frame(spark, [(2021, 50, 1, 'A "B", \\C', None, 1, 2, None, 0, 0, 0, 0, 0, 0, 0, 0, 0)])
    line = ops.csv_lines(players).first().line
    assert line == '1,"A \\"B\\", \\\\C",,1,2,,0,0,0,0,0,0,0,0,0,50'
    back = squad_csv.player_rows(lines_frame(spark, [("squad_2021_50.csv", 1, line)])).first()
    assert back.name == 'A "B", \\C' and back.nationality is None and back.position is None


def test_exported_names_may_hold_line_breaks(spark, scratch, monkeypatch):
    from matchday.sources import store

    rows = [(2021, 50, i, name, None, 1, 2, None, *[0] * 9) for i, name in enumerate(['A\n"B"', "C\r\n\nD", "\\", None, "E"])]
    rows += [(2021, 51, 9, "F", "X", 1, 2, "Goalkeeper", *[0] * 9)]
    table = players_frame(spark, rows)
    monkeypatch.setattr(jobs, "players", lambda *_: table)
    assert jobs.players_csv_export(spark, "", scratch).count() == 6
    path = store.current_versions(spark, scratch).filter("table_name = 'squad_files'").first().path
    assert_same_rows(squad_csv.player_rows(squad_csv.read_files(spark, path)).collect(), table.collect())


def test_a_refresh_that_fails_leaves_the_old_table(spark, sf0001, scratch, monkeypatch):
    from matchday.sources import store

    old = jobs.players_table_build(spark, sf0001, scratch).collect()

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(jobs, "refresh_partitions", fail)
    with pytest.raises(OSError):
        jobs.partial_refresh(spark, sf0001, None, scratch)
    assert store.read_current(spark, scratch, "players").count() == len(old)


def test_tasks_move_their_own_files_into_a_version(spark, scratch):
    """The first task's file is in place though the second one fails, and nobody reads that version."""
    import glob
    import time

    from matchday.sources import store

    def second_fails(batches):
        for batch in batches:
            if batch.column("id")[0].as_py():
                time.sleep(4)
                raise OSError("disk full")
            yield batch

    conf, name = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.algorithm.version"
    usual = conf.get(name)
    conf.set(name, "1")
    try:
        with pytest.raises(Exception, match="disk full"):
            store.write_version(spark.range(0, 2, 1, 2).mapInArrow(second_fails, "id long"), scratch, "numbers")
    finally:
        conf.set(name, usual)
    assert len(glob.glob(f"{scratch}/numbers/*/*.parquet")) == 1
    with pytest.raises(FileNotFoundError):
        store.read_current(spark, scratch, "numbers")


def test_partial_refresh_replaces_only_new_partitions(spark, sf001, scratch):
    import os
    pages = jobs.tables.player_pages(spark, sf001)
    cutoff = pages.agg(F.percentile_approx(F.col("fetched_at").cast("double"), 0.5)).first()[0]
    result = jobs.partial_refresh(spark, sf001, None, scratch)
    cut = F.timestamp_seconds(F.lit(cutoff))
    old = jobs.players(spark, sf001, pages.filter(F.col("fetched_at") <= cut))
    new = jobs.json_players(spark, sf001, pages.filter(F.col("fetched_at") > cut)).join(
        jobs.current_standings(spark, sf001).select("season", "team_id").distinct(), ["season", "team_id"], "left_semi"
    )
    expected = old.join(new.select("season", "team_id").distinct(), ["season", "team_id"], "left_anti").unionByName(new)
    assert_same_rows(result.collect(), expected.collect())
    assert os.path.isdir(scratch)



PLAYER_SQL_CASES = [
    ("players_json_ingest", None),
    ("players_csv_ingest", None),
    ("players_table_build", "SELECT * FROM players"),
    ("squad_report", "squad_report"),
    ("top_scorers", "top_scorers"),
    ("squad_composition", "squad_composition"),
    ("player_season_totals", "player_season_totals"),
    ("player_careers", "player_careers"),
    ("team_discipline", "team_discipline"),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql_name", PLAYER_SQL_CASES)
def test_player_jobs_match_reference_sql(spark, data_root, scratch, name, job, sql_name):
    import os

    from matchday.plans import sql as reference_sql
    from tests.helpers import duckdb_rows

    base = os.path.join(data_root, name)
    if sql_name is None:
        text = reference_sql.load(job)
    elif sql_name.startswith("SELECT"):
        text = reference_sql.with_players(sql_name)
    else:
        text = reference_sql.with_players(reference_sql.load(sql_name))
    fn = getattr(jobs, job)
    writes = job in {"players_json_ingest", "players_csv_ingest", "players_table_build"}
    got = fn(spark, base, scratch) if writes else fn(spark, base)
    assert_same_rows(got.collect(), duckdb_rows(base, text))


def test_long_names_and_line_breaks_in_squad_lines(spark):
    from matchday.sources.squad_csv import FIELDS, _unquote, LINE_PATTERN

    names = ["x" * 100_000, "a\u2028b", "two\nlines"]
    lines = [(",".join([f'"{n}"' if f == "name" else "1" for f in FIELDS]), f'"{n}"', n) for n in names]
    rows = spark.createDataFrame(lines, "line string, raw string, name string")
    assert rows.filter(rows.line.rlike(LINE_PATTERN) & (_unquote(rows.raw) == rows.name)).count() == 3
