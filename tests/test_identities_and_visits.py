"""Duplicate players, visits and account versions against plain versions, on made-up rows."""

import datetime as dt
import os
import random
import unicodedata

from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import player_identity, replay
from matchday.operators import accounts as account_ops
from matchday.plans import accounts as account_jobs
from matchday.plans import streams
from matchday.sources import tables
from tests.helpers import assert_same_rows
from tests.replay_reference import replay as plain_replay


def edits(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        new = [i]
        for k, b in enumerate(two, 1):
            new.append(min(new[-1] + 1, row[k] + 1, row[k - 1] + (a != b)))
        row = new
    return row[-1]


def test_duplicates_match_a_comparison_of_all_players(spark):
    rng = random.Random(9)
    names = ["Ánn", "ann", "a", "ab", "Óscar de la Vega", "oscar delavega", "Jean-Luc Ødegaard", "x", "", None, "123", "bcdefgh"]
    rows = []
    for number in range(260):
        name = rng.choice(names)
        for _ in range(rng.randint(0, 3)) if name else ():
            at = rng.randrange(len(name) + 1)
            name = rng.choice([name[:at] + name[at + 1:], name[:at] + "é" + name[at:], name[:at] + "q" + name[at + 1:]])
        birth = rng.choice([f"199{rng.randint(0, 1)}-0{rng.randint(1, 2)}-1{rng.randint(0, 2)}", "1990-02-30", "1990-1-1", None, "1990-01-10\n"])
        rows.append((number % 240, name, rng.choice(["", None, "Z"]), birth))
    people = []
    for player, first, last, birth in rows:
        letters = "".join(c for c in unicodedata.normalize("NFD", (first or "") + (last or "")).lower() if c.isalpha())
        if letters and birth and len(birth) == 10 and birth != "1990-02-30":
            people.append((player, letters, birth.split("-")))
    want = {}
    for one, name, born in people:
        for two, other, also in people:
            apart = edits(name, other)
            if one < two and apart <= 2 and sum(a == b for a, b in zip(born, also)) >= 2:
                want[one, two] = min(apart, want.get((one, two), 9))
    elements = spark.createDataFrame(rows, "id long, firstname string, lastname string, birth_date string")
    got = player_identity.possible_duplicates(player_identity.identities(elements)).collect()
    assert len(want) > 50 and sorted(map(tuple, got)) == sorted((*pair, n) for pair, n in want.items())


def test_visits_do_not_depend_on_files_order_or_restarts(spark, sf0001, scratch):
    saved = tables.account_requests(spark, sf0001)
    start = dt.datetime(2021, 9, 1, 23, 0)
    fields = dict.fromkeys(schemas.ACCOUNT_REQUEST.fieldNames())
    # Made-up requests exactly thirty minutes apart, and just within.
    extra = [fields | {"request_id": 10**9 + i, "requested_at": start + dt.timedelta(microseconds=at), "action": "view_table", "user_id": 5}
             for i, at in enumerate([0, 1_800_000_000, 3_599_999_999, 5_399_999_998])]
    saved = saved.unionByName(spark.createDataFrame([tuple(row.values()) for row in extra], schemas.ACCOUNT_REQUEST)).cache()
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    saved.filter("request_id % 2 = 1").coalesce(1).write.parquet(source)
    streams.user_visits(spark, source, out, 1, "*.parquet")
    saved.filter("request_id % 2 = 0 OR request_id % 7 = 0").repartition(2).write.mode("append").parquet(source)
    got = streams.user_visits(spark, source, out, 1, "*.parquet")

    want = []
    rows = account_ops.distinct_requests(saved).filter("user_id IS NOT NULL").orderBy("user_id", "requested_at").collect()
    for row in rows:
        seen = row.action.startswith("view_")
        if want and want[-1][0] == row.user_id and row.requested_at - want[-1][2] < dt.timedelta(minutes=30):
            want[-1][2:] = [row.requested_at, want[-1][3] + 1, want[-1][4] + seen]
        else:
            want.append([row.user_id, row.requested_at, row.requested_at, 1, int(seen)])
    assert_same_rows(got.select("user_id", "started_at", "ended_at", "requests", "views").collect(), want)


def test_history_holds_the_accounts_after_every_step(spark, sf0001):
    accounts = tables.accounts(spark, sf0001)
    steps = tables.console_steps(spark, sf0001)
    history = account_jobs.account_history(spark, sf0001).cache()
    teams = {r.team_id for r in account_jobs.latest_season_teams(spark, sf0001).collect()}
    stored = [tuple(r) for r in accounts.collect()]
    requests = [r.asDict() | {"request_id": r.step_id} for r in steps.collect()]
    ids = sorted({r["request_id"] for r in requests})
    chosen = [ids[0], ids[len(ids) // 3], ids[len(ids) // 2], ids[-1]]
    everyone = history.select("user_id").distinct()
    moments = everyone.crossJoin(spark.createDataFrame([(s,) for s in chosen], "step long"))
    got = replay.accounts_at(history, moments).collect()
    want = set()
    for step in chosen:
        table = plain_replay(stored, [r for r in requests if r["request_id"] <= step], teams)
        want |= {(step, row[0], row[1], *row[3:]) for row in table}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    times = {r["request_id"]: r["typed_at"] for r in requests}
    assert all(times.get(r.from_step) == r.from_time and times.get(r.to_step) == r.to_time for r in history.collect())


def test_history_starts_a_new_version_when_old_values_return(spark):
    stored = spark.createDataFrame([(1, "a", "pw", "A", "", -1, "user"), (2, "b", "pw", "B", "", 7, "user")], schemas.ACCOUNT)
    base = dict.fromkeys(schemas.CONSOLE_STEP.fieldNames())
    typed = [("log_in", {"username": "a", "password": "pw"}), ("change_username", {"new_username": "c"}),
             ("change_password", {"password": "pw", "new_password": "x", "confirm_password": "x"}), ("change_username", {"new_username": "a"})]
    at = dt.datetime(2021, 9, 1)
    steps = spark.createDataFrame([
        tuple((base | {"step_id": i, "session_id": 1, "typed_at": at, "action": action} | more).values())
        for i, (action, more) in enumerate(typed, 1)], schemas.CONSOLE_STEP)
    history = replay.account_history(stored, steps, spark.createDataFrame([(7,)], "team_id long"))
    assert sorted(((r.username, r.from_step, r.to_step) for r in history.collect()), key=repr) == [
        ("a", 4, None), ("a", None, 2), ("b", None, None), ("c", 2, 4)]
