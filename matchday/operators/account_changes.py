"""Batches of account requests applied to the accounts table as set operations.

Every request of a batch is validated against the table as it stood before
the batch. Accepted changes are folded into one row per affected user and
merged with the stored rows in a single join on user_id; new accounts are
appended. Rows of users nobody touched pass through unchanged, repeated
rows included. Conflicts are settled by request_id as each rule states.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import parse_int_text
from matchday.operators.accounts import ACCOUNT_COLUMNS, NO_TEAM, distinct_requests
from matchday.session import materialize

MUTATING_ACTIONS = [
    "sign_up", "add_admin", "change_team", "change_password", "change_username",
    "delete_account", "remove_account",
]
NEW_ACCOUNT_ACTIONS = ["sign_up", "add_admin"]
# Tasks that the requests of one account are shared out over when they are looked up.
LOOKUP_COPIES = 8


def new_account_id(request_id: Column) -> Column:
    """The id of an account created by a request.

    The console draws positive ids, so negative ones are free. They depend on the
    request alone, and an admin can type them to remove the account.
    """
    return -request_id - 1


def _free_id(accounts: DataFrame) -> Column:
    """``new_account_id`` of the request, below all stored ids if some are negative already."""
    lowest = accounts.agg(F.least(F.min("user_id"), F.lit(0))).scalar()
    return new_account_id(F.col("request_id")) + lowest


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def complete_sign_up() -> Column:
    """Whether a sign-up has all of its fields; the accounts table holds no nulls."""
    fields = ["username", "password", "first_name", "last_name"]
    return reduce(and_, [F.col(field).isNotNull() for field in fields])


def _stored_usernames(accounts: DataFrame) -> DataFrame:
    return accounts.select("username").distinct()


def _admin_ids(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("role") == "admin").select("user_id").distinct()


def _stored_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select("user_id").distinct()


def _first_per(df: DataFrame, key: str) -> DataFrame:
    """The request with the smallest request_id per ``key`` (an aggregate, not a window)."""
    first = df.groupBy(key).agg(F.min("request_id").alias("request_id"))
    return df.join(first, [key, "request_id"], "left_semi")


def _last_per(df: DataFrame, key: str) -> DataFrame:
    last = df.groupBy(key).agg(F.max("request_id").alias("request_id"))
    return df.join(last, [key, "request_id"], "left_semi")


def new_user_rows(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted sign-ups as new rows, with their request_id.

    A sign-up is accepted when no stored row has exactly its username and it
    is the first complete sign-up for that username. Empty fields are accepted;
    sign-ups with a missing (NULL) field are rejected and claim no name.
    """
    signups = distinct_requests(requests, "sign_up").filter(complete_sign_up())
    free = signups.join(_stored_usernames(accounts), "username", "left_anti")
    accepted = _first_claims(signups, free)
    return accepted.select(
        _free_id(accounts).alias("user_id"),
        "username", "password", "first_name", "last_name",
        F.lit(NO_TEAM).cast("long").alias("team_id"), F.lit("user").alias("role"), "request_id",
    )


def _first_claims(all_claims: DataFrame, free: DataFrame) -> DataFrame:
    """Free claims that also hold the smallest request_id among all claims of the name."""
    first = all_claims.groupBy("username").agg(F.min("request_id").alias("request_id"))
    return free.join(first, ["username", "request_id"], "left_semi")


def new_admin_rows(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted admin creations as new rows, with their request_id.

    Only requests by a user holding a stored admin row count. A request is
    accepted when username and password are non-empty, the username is not
    stored, and it is the first such request for that username.
    """
    by_admins = distinct_requests(requests, "add_admin").join(_admin_ids(accounts), "user_id", "left_semi")
    valid = by_admins.filter(non_empty(F.col("username")) & non_empty(F.col("password")))
    free = valid.join(_stored_usernames(accounts), "username", "left_anti")
    accepted = _first_claims(valid, free)
    return accepted.select(
        _free_id(accounts).alias("user_id"),
        "username", "password", F.col("username").alias("first_name"), F.lit("").alias("last_name"),
        F.lit(NO_TEAM).cast("long").alias("team_id"), F.lit("admin").alias("role"), "request_id",
    )


def team_changes(accounts: DataFrame, requests: DataFrame, valid_teams: DataFrame) -> DataFrame:
    """Accepted favourite-team changes: the last valid request per user.

    The typed team must parse as a 32-bit integer other than -1 and be one
    of ``valid_teams`` (team ids of the latest season).
    """
    reqs = distinct_requests(requests, "change_team").select(
        "request_id", "user_id", parse_int_text(F.col("team_input")).alias("team_id")
    )
    valid = (
        reqs.filter(F.col("team_id").isNotNull() & (F.col("team_id") != NO_TEAM))
        .join(valid_teams.select("team_id").distinct(), "team_id", "left_semi")
        .join(_stored_ids(accounts), "user_id", "left_semi")
    )
    return _last_per(valid, "user_id").select("user_id", "request_id", "team_id")


def password_changes(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted password changes: the first valid request per user.

    Valid when the new password equals its confirmation and exactly one
    stored row has the user's id and the typed old password.
    """
    reqs = distinct_requests(requests, "change_password").filter(
        F.col("new_password").isNotNull() & (F.col("new_password") == F.col("confirm_password"))
    )
    stored = accounts.groupBy("user_id", "password").agg(F.count(F.lit(1)).alias("n"))
    unique = stored.filter(F.col("n") == 1).select("user_id", "password")
    valid = reqs.join(unique, ["user_id", "password"], "left_semi")
    return _first_per(valid, "user_id").select(
        "user_id", "request_id", F.col("password").alias("old_password"), "new_password"
    )


def renames(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted username changes.

    Valid when the new name is non-empty, no stored row holds it (the
    requester's own included) and the user exists. The last valid request
    per user is kept, then the first kept request per new name wins.
    """
    reqs = distinct_requests(requests, "change_username").filter(non_empty(F.col("new_username")))
    valid = (
        reqs.join(
            _stored_usernames(accounts).withColumnRenamed("username", "new_username"),
            "new_username",
            "left_anti",
        ).join(_stored_ids(accounts), "user_id", "left_semi")
    )
    kept = _last_per(valid.select("user_id", "request_id", "new_username"), "user_id")
    return _first_per(kept, "new_username")


def deletion_requests(requests: DataFrame) -> DataFrame:
    """Self-service deletions with the id that each removes."""
    return distinct_requests(requests, "delete_account").filter(
        F.col("user_id").isNotNull()).select("request_id", "user_id")


def deletions(requests: DataFrame) -> DataFrame:
    """User ids of self-service deletions."""
    return deletion_requests(requests).select("user_id").distinct()


def removal_requests(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Removals by admins with the id that each removes; an admin cannot remove themself."""
    reqs = distinct_requests(requests, "remove_account").join(_admin_ids(accounts), "user_id", "left_semi")
    targets = reqs.select("request_id", "user_id", parse_int_text(F.col("target_input")).alias("target_id"))
    valid = targets.filter(F.col("target_id").isNotNull() & (F.col("target_id") != F.col("user_id")))
    return valid.select("request_id", F.col("target_id").alias("user_id"))


def admin_removals(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Target ids of removals by admins."""
    return removal_requests(accounts, requests).select("user_id").distinct()


def _flagged(log: DataFrame, column: str, known: DataFrame, flag: str) -> DataFrame:
    """``log`` with ``flag`` true where ``column`` holds one of the ``known`` values, else NULL.

    Most requests lack a value, and a few accounts make very many requests. So that neither
    meet in one task, requests without a value are spread by their own ids, and the others
    are shared out over copies of the known values.
    """
    copy = F.pmod("request_id", F.lit(LOOKUP_COPIES)).cast("string")
    wanted = F.coalesce(F.concat(copy, F.lit(" "), F.col(column)), F.col("request_id").cast("string"))
    copies = known.toDF("value").distinct().withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_COPIES - 1))))
    found = copies.select(F.concat("copy", F.lit(" "), "value").alias("wanted"), F.lit(True).alias(flag))
    return log.withColumn("wanted", wanted).join(found, "wanted", "left").drop("wanted")


def without_personal_data(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """The request log with nothing left that tells who a deleted account belonged to.

    Requests of accounts that are gone, and log-ins and sign-ups with the username of one that was
    removed, lose all that was typed and the user. Where others typed the id of a missing
    account, only that goes. Ids, times and actions of requests stay, so activity counts do too.
    """
    removed = deletions(requests).union(admin_removals(accounts, requests)).distinct()
    remaining = accounts.join(removed, "user_id", "left_anti").select("user_id")
    names = accounts.join(removed, "user_id", "left_semi").select("username")
    marked = distinct_requests(requests).withColumn("target_id", parse_int_text(F.col("target_input")))
    for column, known, flag in (
        ("user_id", remaining, "remains"), ("username", names, "was_removed"), ("target_id", remaining, "target_remains"),
    ):
        marked = _flagged(marked, column, known, flag)
    by_user = F.col("user_id").isNotNull()
    personal = F.when(by_user, F.col("remains").isNull()).otherwise(F.col("was_removed").isNotNull())
    unknown_target = F.col("target_id").isNotNull() & F.col("target_remains").isNull()
    kept = {"request_id", "requested_at", "action"}
    return marked.select(*[
        F.col(name) if name in kept
        else F.when(~(personal | unknown_target) if name == "target_input" else ~personal, F.col(name)).alias(name)
        for name in requests.columns])


def fold_changes(
    removed: DataFrame | None = None,
    teams: DataFrame | None = None,
    passwords: DataFrame | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """One row per affected user with every accepted change of that user."""
    parts = []

    def part(df: DataFrame, **cols: Column) -> DataFrame:
        base = {
            "removed": F.lit(False),
            "team_id": F.lit(None).cast("long"),
            "new_username": F.lit(None).cast("string"),
            "old_password": F.lit(None).cast("string"),
            "new_password": F.lit(None).cast("string"),
        }
        base.update(cols)
        return df.select("user_id", *[v.alias(k) for k, v in base.items()])

    if removed is not None:
        parts.append(part(removed, removed=F.lit(True)))
    if teams is not None:
        parts.append(part(teams, team_id=F.col("team_id")))
    if passwords is not None:
        parts.append(part(passwords, old_password=F.col("old_password"), new_password=F.col("new_password")))
    if names is not None:
        parts.append(part(names, new_username=F.col("new_username")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("user_id").agg(
        F.max("removed").alias("c_removed"),
        F.max("team_id").alias("c_team_id"),
        F.max("new_username").alias("c_username"),
        F.max("old_password").alias("c_old_password"),
        F.max("new_password").alias("c_new_password"),
    )


def apply_changes(accounts: DataFrame, changes: DataFrame | None, new_rows: DataFrame | None = None) -> DataFrame:
    """The accounts table after the folded changes and the new rows.

    One left join on user_id; untouched rows keep every column as stored.
    A password change keeps only the user's row with the old password.
    """
    rows = accounts.select(*ACCOUNT_COLUMNS)
    if changes is not None:
        joined = rows.join(changes, "user_id", "left")
        changed_password = F.col("c_old_password").isNotNull()
        keep = ~F.coalesce(F.col("c_removed"), F.lit(False)) & (
            ~changed_password | (F.col("password") == F.col("c_old_password"))
        )
        rows = joined.filter(keep).select(
            "user_id",
            F.coalesce("c_username", "username").alias("username"),
            F.when(changed_password, F.col("c_new_password")).otherwise(F.col("password")).alias("password"),
            "first_name",
            "last_name",
            F.coalesce("c_team_id", "team_id").alias("team_id"),
            "role",
        )
    if new_rows is not None:
        rows = rows.unionByName(new_rows.select(*ACCOUNT_COLUMNS))
    return rows


def batch_apply(accounts: DataFrame, requests: DataFrame, valid_teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one whole batch of mixed requests; returns (accounts, rejected).

    Each kind is validated exactly as in its own batch rule against the
    table before the batch. Users removed by a deletion or an admin removal
    lose their rows and every other change. A new account and a rename that
    claim the same username go to the smaller request_id. ``rejected`` lists
    every changing request that was not applied, with a reason.

    The valid requests of all kinds are written to the shared folder once; the
    new table and the rejected list are both made from them.
    """
    created = new_user_rows(accounts, requests).unionByName(new_admin_rows(accounts, requests))
    removals = deletion_requests(requests).unionByName(removal_requests(accounts, requests))
    valid = materialize(
        created.withColumn("kind", F.lit("created"))
        .unionByName(removals.withColumn("kind", F.lit("removed")), allowMissingColumns=True)
        .unionByName(team_changes(accounts, requests, valid_teams).withColumn("kind", F.lit("team")),
                     allowMissingColumns=True)
        .unionByName(password_changes(accounts, requests).withColumn("kind", F.lit("password")),
                     allowMissingColumns=True)
        .unionByName(renames(accounts, requests).withColumn("kind", F.lit("name")), allowMissingColumns=True))

    removed = valid.filter(F.col("kind") == "removed").select("user_id").distinct()
    kept = valid.filter(F.col("kind").isin("team", "password", "name")).join(removed, "user_id", "left_anti")
    kept = kept.unionByName(valid.filter(F.col("kind") == "created"))
    claims = kept.filter(F.col("kind").isin("created", "name")).withColumn(
        "claimed", F.coalesce("new_username", "username"))
    first = claims.groupBy("claimed").agg(F.min("request_id").alias("request_id"))
    won = claims.join(first, ["claimed", "request_id"], "left_semi").select(kept.columns)
    applied = kept.filter(F.col("kind").isin("team", "password")).unionByName(won)

    def of_kind(kind: str) -> DataFrame:
        return applied.filter(F.col("kind") == kind)

    changes = fold_changes(removed=removed, teams=of_kind("team"), passwords=of_kind("password"), names=of_kind("name"))
    result = apply_changes(accounts, changes, of_kind("created"))
    done = applied.select("request_id").unionByName(
        valid.filter(F.col("kind") == "removed").select("request_id"))
    left_out = requests.filter(F.col("action").isin(MUTATING_ACTIONS)).join(done, "request_id", "left_anti")
    return result, rejections(accounts, distinct_requests(left_out), valid_teams, removed)


def rejections(accounts: DataFrame, left_out: DataFrame, valid_teams: DataFrame, removed: DataFrame) -> DataFrame:
    """Requests that were not applied, with the first reason that holds."""
    users = accounts.groupBy("user_id").agg(F.max(F.col("role") == "admin").alias("is_admin"))
    names = _stored_usernames(accounts).select(F.col("username").alias("claimed"), F.lit(True).alias("taken"))
    teams = valid_teams.select("team_id", F.lit(True).alias("in_season")).distinct()
    secrets = accounts.groupBy("user_id", "password").agg((F.count(F.lit(1)) == 1).alias("one_match"))
    claimed = F.when(F.col("action") == "change_username", F.col("new_username")).otherwise(F.col("username"))
    flagged = (
        left_out.withColumn("claimed", claimed).withColumn("team_id", parse_int_text(F.col("team_input")))
        .join(users, "user_id", "left").join(names, "claimed", "left").join(teams, "team_id", "left")
        .join(secrets, ["user_id", "password"], "left")
        .join(removed.withColumn("is_removed", F.lit(True)), "user_id", "left"))

    def missing(flag: str) -> Column:
        return ~F.coalesce(F.col(flag), F.lit(False))

    action, by_admin = F.col("action"), F.col("action").isin("add_admin", "remove_account")
    own_change = action.isin("change_team", "change_password", "change_username")
    reason = (
        F.when(own_change & ~missing("is_removed"), "account_removed")
        .when((action == "delete_account") | (own_change & F.col("is_admin").isNull()), "unknown_account")
        .when(by_admin & missing("is_admin"), "not_an_admin")
        .when(action == "remove_account",
              F.when(parse_int_text(F.col("target_input")).isNull(), "not_an_id").otherwise("own_account"))
        .when(action == "change_team",
              F.when(F.col("team_id").isNull(), "not_an_id").when(F.col("team_id") == NO_TEAM, "cancelled")
              .when(missing("in_season"), "team_not_in_season").otherwise("later_request_counts"))
        .when(action == "change_password",
              F.when(~F.col("new_password").eqNullSafe(F.col("confirm_password")), "confirmation_differs")
              .when(missing("one_match"), "wrong_password").otherwise("earlier_request_counts"))
        .when((action == "sign_up") & ~complete_sign_up(), "missing_field")
        .when((action == "change_username") & ~non_empty(F.col("new_username")), "empty_field")
        .when((action == "add_admin") & ~(non_empty(F.col("username")) & non_empty(F.col("password"))), "empty_field")
        .when(~missing("taken"), "username_taken")
        .otherwise("other_request_counts"))
    return flagged.select("request_id", "action", "user_id", reason.alias("reason"))
