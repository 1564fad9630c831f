import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import account_changes as changes
from matchday.operators import accounts as ops

T = dt.datetime(2021, 9, 1, 10, 0)

# Accounts and requests below are made up for the tests; the passwords are
# placeholder tokens, not real credentials.
ACCOUNTS = [
    (1, "ann", "pw-a", "Ann", "A", 5000, "user"),
    (2, "bob", "pw-b", "Bob", "B", -1, "user"),
    (2, "bob2", "pw-b2", "Rob", "B", -1, "user"),      # a second person holding id 2
    (3, "root", "pw-r", "root", "", -1, "admin"),
    (4, "Ann ", "pw-c", "Cat", "C", 5001, "user"),
    (5, "dup", "pw-d", "Dee", "D", 5000, "user"),
    (5, "dup", "pw-d", "Dee", "D", 5000, "user"),       # inserted twice
]


def accounts(spark, rows=ACCOUNTS):
    return spark.createDataFrame(rows, schemas.ACCOUNT)


def req(rid, action, user_id=None, minutes=0, **fields):
    base = {f: None for f in schemas.ACCOUNT_REQUEST.fieldNames()}
    base.update(request_id=rid, requested_at=T + dt.timedelta(minutes=minutes), action=action, user_id=user_id)
    base.update(fields)
    return tuple(base[f] for f in schemas.ACCOUNT_REQUEST.fieldNames())


def requests(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNT_REQUEST)


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_credential_match_needs_exactly_one_stored_row(spark):
    reqs = requests(spark, [
        req(1, "log_in", username="ann", password="pw-a"),
        req(1, "log_in", username="ann", password="pw-a"),      # replayed
        req(2, "log_in", username="dup", password="pw-d"),      # stored twice: two matches
        req(3, "log_in", username="ann", password="PW-A"),
        req(4, "log_in", username="ann' OR '1'='1", password="x"),
        req(5, "log_in", username=None, password="pw-a"),
        req(6, "log_in", username="Ann ", password="pw-c"),
    ])
    got = {r.request_id: (r.success, r.user_id, r.role) for r in ops.credential_match(accounts(spark), reqs).collect()}
    assert got == {
        1: (True, 1, "user"), 2: (False, None, None), 3: (False, None, None), 4: (False, None, None),
        5: (False, None, None), 6: (True, 4, "user"),
    }


def test_clean_users_flags_shared_ids_and_maps_no_team(spark):
    rows = {(r.user_id, r.username): r for r in ops.clean_users(accounts(spark)).collect()}
    assert len(rows) == 6
    assert rows[(2, "bob")].id_conflict and rows[(2, "bob2")].id_conflict and not rows[(1, "ann")].id_conflict
    assert rows[(2, "bob")].team_id is None and rows[(1, "ann")].team_id == 5000


def test_reads(spark):
    acc = accounts(spark)
    assert [r.user_id for r in ops.list_admins(acc).collect()] == [3]
    assert sorted(r.username for r in ops.users_without_team(acc).collect()) == ["bob", "bob2"]
    conflicts = sorted((r.normalized, r.username, r.group_rows) for r in ops.username_conflicts(acc).collect())
    assert conflicts == [("ann", "Ann ", 2), ("ann", "ann", 2)]
    coll = ops.user_id_collisions(acc).collect()
    assert [(r.user_id, r.rows_held, r.usernames) for r in coll] == [(2, 2, ["bob", "bob2"])]


def test_register_users_first_claim_wins(spark):
    reqs = requests(spark, [
        req(10, "sign_up", username="new", password="p1", first_name="N", last_name="W"),
        req(9, "sign_up", username="new", password="p0", first_name="N"),      # no last name: claims nothing
        req(11, "sign_up", username="new", password="p2", first_name="M", last_name="W"),
        req(12, "sign_up", username="ann", password="p3", first_name="A", last_name="A"),
        req(13, "sign_up", username="", password="", first_name="", last_name=""),
        req(13, "sign_up", username="", password="", first_name="", last_name=""),
    ])
    out = changes.apply_changes(accounts(spark), None, changes.new_user_rows(accounts(spark), reqs))
    rows = out.collect()
    assert len(rows) == len(ACCOUNTS) + 2
    new = sorted((r.user_id, r.username, r.password, r.team_id, r.role) for r in rows if r.user_id < 0)
    assert new == [
        (-14, "", "", -1, "user"),
        (-11, "new", "p1", -1, "user"),
    ]


def test_new_ids_stay_clear_of_stored_negative_ones(spark):
    stored = [*ACCOUNTS, (-11, "old", "pw-o", "Old", "O", -1, "user")]
    rows = requests(spark, [req(i, "sign_up", username=f"n{i}", password="x", first_name="", last_name="") for i in (10, 12)])
    ids = {r.user_id for r in changes.new_user_rows(accounts(spark, stored), rows).collect()}
    assert len(ids) == 2 and max(ids) < -11


def test_favourite_team_squad_follows_the_team_and_skips_fans_without_one(spark):
    standings = spark.createDataFrame([(1, 2020, 5000), (2, 2021, 5000), (1, 2020, 5001)], "league_id int, season int, team_id long")
    squad = spark.createDataFrame(
        [(season, 5000, "Attacker", player, f"P{player}", 90, 1, 50.0) for season, player in ((2020, 1), (2021, 2), (2021, 3))],
        "season int, team_id long, position_group string, player_id long, name string, minutes int, goals int, conversion_rate double")
    got = ops.favourite_team_squad(accounts(spark), standings, squad).collect()
    # The fan of team 5001 has no squad to see; the account inserted twice is one fan.
    assert sorted((r.user_id, r.season, r.player_id) for r in got) == [(1, 2021, 2), (1, 2021, 3), (5, 2021, 2), (5, 2021, 3)]


def test_log_without_deleted_people(spark):
    rows = requests(spark, [
        req(1, "delete_account", 1), req(2, "remove_account", 3, target_input="4"), req(3, "log_in", username="ann", password="x"),
        req(4, "log_in", username="bob", password="x"), req(5, "view_table", 77), req(6, "remove_account", 2, target_input="1"),
        req(6, "remove_account", 2, target_input="1"), req(7, "remove_account", 2, target_input="5"), req(8, "change_team", 5, team_input="7"),
        req(9, "remove_account", 3, target_input="me")])
    got = {r.request_id: (r.action, r.user_id, r.username, r.team_input, r.target_input)
           for r in changes.without_personal_data(accounts(spark), rows).collect()}
    assert got == {
        1: ("delete_account", None, None, None, None), 2: ("remove_account", 3, None, None, None),
        3: ("log_in", None, None, None, None), 4: ("log_in", None, "bob", None, None), 5: ("view_table", None, None, None, None),
        6: ("remove_account", 2, None, None, None), 7: ("remove_account", 2, None, None, "5"),
        8: ("change_team", 5, None, "7", None), 9: ("remove_account", 3, None, None, "me")}


def test_register_admins_by_admins_only(spark):
    reqs = requests(spark, [
        req(19, "add_admin", user_id=3, username="boss"),                      # no password: claims nothing
        req(20, "add_admin", user_id=3, username="boss", password="x"),
        req(21, "add_admin", user_id=1, username="sneaky", password="x"),
        req(22, "add_admin", user_id=3, username="", password="x"),
        req(23, "add_admin", user_id=3, username="bob", password="x"),
    ])
    new = changes.new_admin_rows(accounts(spark), reqs).collect()
    assert [(r.username, r.first_name, r.last_name, r.role, r.team_id) for r in new] == [("boss", "boss", "", "admin", -1)]


def test_set_favourite_team_rules(spark):
    teams = spark.createDataFrame([(5000,), (5001,), (33,)], "team_id bigint")
    reqs = requests(spark, [
        req(30, "change_team", user_id=1, team_input="5001"),
        req(31, "change_team", user_id=1, team_input="-1"),       # cancel: ignored
        req(32, "change_team", user_id=2, team_input="٣٣"),       # Arabic-Indic digits
        req(33, "change_team", user_id=4, team_input=" 5000 "),   # blanks: ignored
        req(34, "change_team", user_id=5, team_input="9999"),     # not in standings
        req(35, "change_team", user_id=99, team_input="5000"),    # unknown user
    ])
    out = changes.apply_changes(accounts(spark), changes.fold_changes(teams=changes.team_changes(accounts(spark), reqs, teams)))
    got = sorted((r.user_id, r.username, r.team_id) for r in out.collect())
    assert got == [(1, "ann", 5001), (2, "bob", 33), (2, "bob2", 33), (3, "root", -1), (4, "Ann ", 5001),
                   (5, "dup", 5000), (5, "dup", 5000)]


def test_change_credential_collapses_rows_of_the_user(spark):
    reqs = requests(spark, [
        req(40, "change_password", user_id=2, password="pw-b2", new_password="n1", confirm_password="n1"),
        req(41, "change_password", user_id=2, password="pw-b", new_password="n2", confirm_password="n2"),
        req(42, "change_password", user_id=1, password="pw-a", new_password="n3", confirm_password="typo"),
        req(43, "change_password", user_id=5, password="pw-d", new_password="n4", confirm_password="n4"),
        req(44, "change_password", user_id=4, password="pw-c", new_password="", confirm_password=""),
    ])
    out = changes.apply_changes(accounts(spark), changes.fold_changes(passwords=changes.password_changes(accounts(spark), reqs)))
    got = sorted((r.user_id, r.username, r.password) for r in out.collect())
    assert got == [(1, "ann", "pw-a"), (2, "bob2", "n1"), (3, "root", "pw-r"), (4, "Ann ", ""),
                   (5, "dup", "pw-d"), (5, "dup", "pw-d")]


def test_rename_rules(spark):
    reqs = requests(spark, [
        req(50, "change_username", user_id=1, new_username="zed"),
        req(51, "change_username", user_id=1, new_username="ann2"),   # later request of user 1 wins
        req(52, "change_username", user_id=4, new_username="ann2"),   # loses the name to request 51? no: 51 < 52
        req(53, "change_username", user_id=5, new_username="dup"),    # own name: rejected
        req(54, "change_username", user_id=2, new_username="ann"),    # taken
        req(55, "change_username", user_id=3, new_username=""),
    ])
    out = changes.apply_changes(accounts(spark), changes.fold_changes(names=changes.renames(accounts(spark), reqs)))
    got = sorted((r.user_id, r.username) for r in out.collect())
    assert got == [(1, "ann2"), (2, "bob"), (2, "bob2"), (3, "root"), (4, "Ann "), (5, "dup"), (5, "dup")]


def test_deletions_and_admin_removals(spark):
    reqs = requests(spark, [
        req(60, "delete_account", user_id=2),
        req(61, "delete_account", user_id=77),
        req(62, "remove_account", user_id=3, target_input="3"),     # self: ignored
        req(63, "remove_account", user_id=1, target_input="4"),     # not an admin
        req(64, "remove_account", user_id=3, target_input="٥"),     # removes user 5
    ])
    removed = changes.deletions(reqs).unionByName(changes.admin_removals(accounts(spark), reqs))
    out = changes.apply_changes(accounts(spark), changes.fold_changes(removed=removed))
    assert sorted(r.user_id for r in out.collect()) == [1, 3, 4]


def test_batch_apply_drops_changes_of_removed_users_and_settles_names(spark):
    teams = spark.createDataFrame([(5000,), (5001,)], "team_id bigint")
    reqs = requests(spark, [
        req(70, "change_team", user_id=4, team_input="5000"),
        req(71, "delete_account", user_id=4),
        req(72, "change_username", user_id=1, new_username="fresh"),
        req(73, "sign_up", username="fresh", password="p", first_name="F", last_name="R"),
        req(74, "sign_up", username="other", password="p", first_name="O", last_name="R"),
        req(75, "change_password", user_id=1, password="pw-a", new_password="z", confirm_password="z"),
        req(76, "log_in", username="ann", password="pw-a"),
    ])
    out, rejected = changes.batch_apply(accounts(spark), reqs, teams)
    got = sorted((r.user_id, r.username, r.password, r.team_id) for r in out.collect())
    assert got == [
        (-75, "other", "p", -1), (1, "fresh", "z", 5000), (2, "bob", "pw-b", -1), (2, "bob2", "pw-b2", -1), (3, "root", "pw-r", -1),
        (5, "dup", "pw-d", 5000), (5, "dup", "pw-d", 5000),
    ]
    assert {r.request_id: r.reason for r in rejected.collect()} == {
        70: "account_removed", 73: "other_request_counts",
    }


def test_rejected_requests_say_why(spark):
    teams = spark.createDataFrame([(5000,), (5001,)], "team_id bigint")
    cases = {
        "missing_field": req(1, "sign_up", username="x", password="p"),
        "username_taken": req(2, "sign_up", username="ann", password="p", first_name="A", last_name="B"),
        "not_an_admin": req(3, "add_admin", user_id=1, username="y", password="p"),
        "empty_field": req(4, "add_admin", user_id=3, username="", password="p"),
        "own_account": req(5, "remove_account", user_id=3, target_input="3"),
        "not_an_id": req(6, "remove_account", user_id=3, target_input="x"),
        "cancelled": req(7, "change_team", user_id=1, team_input="-1"),
        "team_not_in_season": req(8, "change_team", user_id=1, team_input="7"),
        "unknown_account": req(9, "change_team", user_id=77, team_input="5000"),
        "confirmation_differs": req(10, "change_password", user_id=1, password="pw-a", new_password="n",
                                    confirm_password="m"),
        "wrong_password": req(11, "change_password", user_id=1, password="?", new_password="n", confirm_password="n"),
        "later_request_counts": req(12, "change_team", user_id=1, team_input="5000"),
    }
    rows = [*cases.values(), req(13, "change_team", user_id=1, team_input="5001")]
    _, rejected = changes.batch_apply(accounts(spark), requests(spark, rows), teams)
    assert {r.reason: r.request_id for r in rejected.collect()} == {why: row[0] for why, row in cases.items()}


ACCOUNT_SQL_CASES = [
    ("list_admins", "list_admins", False),
    ("users_without_team", "users_without_team", False),
    ("accounts_clean_load", "accounts_clean_load", False),
    ("credential_match", "credential_match", False),
    ("username_conflicts", "username_conflicts", False),
    ("user_id_collisions", "user_id_collisions", False),
    ("delete_users", "delete_users", False),
    ("register_users", "register_users", False),
    ("fans_per_team", "fans_per_team", True),
    ("stale_favourite_teams", "stale_favourite_teams", True),
    ("favourite_team_stats", "favourite_team_stats", True),
]




@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,needs_standings", ACCOUNT_SQL_CASES)
def test_account_jobs_match_reference_sql(spark, data_root, scratch, name, job, sql, needs_standings):
    import os

    from matchday.plans import accounts as jobs
    from matchday.plans import sql as reference_sql
    from tests.helpers import assert_same_rows, duckdb_rows

    base = os.path.join(data_root, name)
    text = reference_sql.load(sql)
    if needs_standings:
        text = reference_sql.with_current_standings(text)
    fn = getattr(jobs, job)
    writes = job in {"accounts_clean_load", "delete_users", "register_users"}
    got = fn(spark, base, scratch) if writes else fn(spark, base)
    assert_same_rows(got.collect(), duckdb_rows(base, text))


def test_requests_without_a_target_do_not_meet_in_one_task(spark):
    """Made-up requests: all without a target, half of them by one user."""
    empty = dict.fromkeys(schemas.ACCOUNT_REQUEST.fieldNames())
    rows = [tuple((empty | {"request_id": i, "requested_at": dt.datetime(2021, 9, 1), "action": "view_table",
                            "user_id": i if i % 2 else 1}).values()) for i in range(2000)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        cleaned = changes.without_personal_data(accounts(spark), spark.createDataFrame(rows, schemas.ACCOUNT_REQUEST))
        sizes = [r["count"] for r in cleaned.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 2000 and max(sizes) < 1000
