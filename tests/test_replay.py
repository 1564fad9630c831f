import datetime as dt
import os

import pytest

from matchday import schemas
from matchday.operators import replay as ops
from matchday.operators.accounts import latest_season_teams
from matchday.plans.standings import current_standings
from matchday.session import shared_dir
from matchday.sources import tables
from tests.helpers import assert_same_rows
from tests.replay_reference import replay as reference_replay
from tests.test_accounts import ACCOUNTS, accounts, req, requests


def test_replay_small_chain_matches_reference(spark):
    shared_dir(spark)
    teams = spark.createDataFrame([(5000,), (5001,)], "team_id bigint")
    rows = [
        req(1, "change_username", user_id=1, new_username="free"),      # ann -> free, releases "ann"
        req(2, "sign_up", username="ann", password="p", first_name="N", last_name="A"),   # now free: wins
        req(3, "change_username", user_id=4, new_username="ann"),       # taken again by request 2
        req(4, "remove_account", user_id=3, target_input="1"),         # admin removes user 1, freeing "free"
        req(5, "change_username", user_id=4, new_username="free"),     # wins
        req(6, "change_team", user_id=1, team_input="5001"),           # user 1 is gone
        req(7, "change_password", user_id=2, password="pw-b", new_password="x", confirm_password="x"),
        req(8, "change_password", user_id=2, password="x", new_password="y", confirm_password="y"),
        req(9, "change_username", user_id=2, new_username="bob2"),     # bob2 row was dropped at 7: free
        req(10, "delete_account", user_id=3),                          # admin leaves
        req(11, "remove_account", user_id=3, target_input="4"),        # no longer an admin
        req(12, "add_admin", user_id=3, username="z", password="z"),   # no longer an admin
        req(13, "change_team", user_id=4, team_input="٥٠٠٠"),
        req(13, "change_team", user_id=4, team_input="٥٠٠٠"),          # replayed row
    ]
    got = ops.replay(accounts(spark), requests(spark, rows), teams)
    want = reference_replay(ACCOUNTS, [dict(zip(_fields(), r)) for r in rows], {5000, 5001})
    assert_same_rows(got.collect(), want)


def test_new_accounts_act_like_any_other(spark):
    teams = spark.createDataFrame([(5000,), (5001,)], "team_id bigint")
    rows = [
        req(1, "change_team", user_id=-3, team_input="5001"),          # before the account is there
        req(2, "sign_up", username="new", password="p", first_name="N", last_name="W"),
        req(3, "change_username", user_id=-3, new_username="newer"),
        req(4, "sign_up", username="new", password="q", first_name="M", last_name="W"),
        req(5, "change_team", user_id=-3, team_input="5000"),
        req(6, "change_password", user_id=-3, password="p", new_password="p2", confirm_password="p2"),
        req(7, "add_admin", user_id=3, username="chief", password="c"),
        req(8, "remove_account", user_id=-8, target_input="-5"),       # the new admin removes the second "new"
        req(9, "change_username", user_id=1, new_username="new"),
        req(10, "delete_account", user_id=-8),
        req(11, "remove_account", user_id=-8, target_input="2"),       # no longer there
    ]
    got = ops.replay(accounts(spark), requests(spark, rows), teams)
    want = reference_replay(ACCOUNTS, [dict(zip(_fields(), r)) for r in rows], {5000, 5001})
    assert_same_rows(got.collect(), want)
    assert (-3, "newer", "p2", "N", "W", 5000, "user") in want and not any(r[0] in (-5, -8) for r in want)


def test_late_turns_apply_only_accounts_with_changed_requests(spark, monkeypatch):
    """Each rename waits for the name that the one before would have freed, had "ann" not been taken."""
    teams = spark.createDataFrame([(5000,)], "team_id bigint")
    rows = [req(i, "sign_up", username=f"u{i}", password="p", first_name="N", last_name="A") for i in range(1, 301)]
    rows += [req(301, "change_username", user_id=-2, new_username="ann")]
    rows += [req(300 + i, "change_username", user_id=-i - 1, new_username=f"u{i - 1}") for i in range(2, 6)]
    applied, account_spans = [], ops.account_spans

    def counted(events, *args):
        applied.append(events.count())
        return account_spans(events, *args)

    monkeypatch.setattr(ops, "account_spans", counted)
    got = ops.replay(accounts(spark), requests(spark, rows), teams)
    assert_same_rows(got.collect(), reference_replay(ACCOUNTS, [dict(zip(_fields(), r)) for r in rows], {5000}))
    assert max(applied) > 300 and len(applied) > 4 and max(applied[3:]) < 20


def test_a_chain_of_log_ins_with_new_passwords_takes_few_turns(spark, monkeypatch):
    """Each session logs in with the password that the one before has set (all made up for the test)."""
    base = dict.fromkeys(schemas.CONSOLE_STEP.fieldNames())
    typed = [(1, "sign_up", {"new_user_id": 9, "username": "new", "password": "p1", "first_name": "N", "last_name": "A"})]
    for i in range(1, 7):
        typed += [(i, "log_in", {"username": "new", "password": f"p{i}"}), (i, "change_password", {
            "password": f"p{i}", "new_password": f"p{i + 1}", "confirm_password": f"p{i + 1}"})]
    steps = spark.createDataFrame([
        tuple((base | {"step_id": i, "session_id": session, "typed_at": dt.datetime(2021, 9, 1), "action": action} | more).values())
        for i, (session, action, more) in enumerate(typed, 1)], schemas.CONSOLE_STEP)
    turns, account_spans = [], ops.account_spans
    monkeypatch.setattr(ops, "account_spans", lambda *args: turns.append(1) or account_spans(*args))
    got = ops.replay_sessions(accounts(spark), steps, spark.createDataFrame([(5000,)], "team_id bigint"))
    assert [row.password for row in got.collect() if row.user_id == 9] == ["p7"]
    assert len(turns) <= 3


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sessions_match_reference_on_tables(spark, data_root, name):
    base = os.path.join(data_root, name)
    acc, steps = tables.accounts(spark, base), tables.console_steps(spark, base)
    teams = latest_season_teams(current_standings(spark, base))
    got = ops.replay_sessions(acc, steps, teams)
    want = reference_replay(
        [tuple(r) for r in acc.collect()],
        [r.asDict() | {"request_id": r.step_id} for r in steps.collect()],
        {r.team_id for r in teams.collect()},
    )
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_audit_trail_matches_reference_on_tables(spark, data_root, name):
    base = os.path.join(data_root, name)
    acc, steps = tables.accounts(spark, base), tables.console_steps(spark, base)
    teams = latest_season_teams(current_standings(spark, base))
    got = ops.audit_trail(acc, steps, teams)
    want = []
    reference_replay(
        [tuple(r) for r in acc.collect()],
        [r.asDict() | {"request_id": r.step_id} for r in steps.collect()],
        {r.team_id for r in teams.collect()}, want)
    assert_same_rows(got.select("step_id", "user_id", "username", "role", "took_effect").collect(), want)
    assert {row[-1] for row in want} == {None, True, False}


def _fields():
    from matchday import schemas

    return schemas.ACCOUNT_REQUEST.fieldNames()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_matches_reference_on_tables(spark, data_root, name):
    shared_dir(spark)
    base = os.path.join(data_root, name)
    acc = tables.accounts(spark, base)
    reqs = tables.account_requests(spark, base)
    teams = latest_season_teams(current_standings(spark, base))
    got = ops.replay(acc, reqs, teams)
    want = reference_replay(
        [tuple(r) for r in acc.collect()],
        [r.asDict() for r in reqs.collect()],
        {r.team_id for r in teams.collect()},
    )
    assert_same_rows(got.collect(), want)
