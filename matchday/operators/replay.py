"""Replaying account requests one at a time, in request order, as Spark jobs.

Each request acts on the table left by all earlier ones. Most of that dependence
stays inside one account id: its rows, passwords, names and team. Three things
cross accounts: a username must be free when claimed, a removal or a new admin
needs a living admin, and in console sessions a log-in decides who acts. The
replay alternates two steps until nothing changes:

* apply the accepted requests of every account id in order, and note from when
  until when it holds each username, admin rights and credentials;
* decide from these spans which requests are accepted.

A decision depends only on earlier requests, so each turn settles at least one more
link of every chain of dependent requests, and the settled result is the sequential
one, wherever the turns start; those of console sessions start from a guess of who acts. Once a turn changes little, later ones apply only the accounts whose requests
changed since, and decide only the sessions that name them. Accounts that no request
can reach take no part until the end. Every turn is checkpointed to the shared folder,
so lineage stays short.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import parse_int_text
from matchday.operators.account_changes import (
    MUTATING_ACTIONS, NEW_ACCOUNT_ACTIONS, complete_sign_up, new_account_id, non_empty)
from matchday.operators.accounts import ACCOUNT_COLUMNS, NO_TEAM, distinct_requests
from matchday.session import materialize

# Stored rows count as there before every request.
BEFORE_ALL = -1
# Turns that change less than one in so many events are followed by partial ones.
PARTIAL_BELOW = 50
TEXTS = ["username", "password", "new_password", "first_name", "last_name"]
EVENT_COLUMNS = ["user_id", "rid", "session_id", "action", *TEXTS, "team_id", "role"]

# What an account id held, from request ``since`` until request ``until`` (NULL: to the
# end): a username, admin rights, or ``copies`` rows with the same credentials.
# Facts named "row" are the rows left at the end.
SPANS = (
    "user_id long, fact string, username string, password string, first_name string, last_name string, "
    "team_id long, role string, copies long, since long, until long"
)


class AccountRows:
    """The rows of one account id while its events are applied in request order."""

    def __init__(self, user_id: int):
        self.user_id = user_id
        self.rows: list[dict] = []
        self.held: dict[tuple, int] = {}

    def apply(self, event: dict) -> Iterator[dict]:
        """Apply one event; returns the spans that it ended."""
        action = event["action"]
        if action == "add_row":
            self.rows.append({c: event[c] for c in ACCOUNT_COLUMNS})
        elif action == "remove":
            self.rows = []
        elif action == "change_team":
            self.rows = [row | {"team_id": event["team_id"]} for row in self.rows]
        elif action == "change_username":
            self.rows = [row | {"username": event["username"]} for row in self.rows]
        elif action == "change_password":
            matching = [row for row in self.rows if row["password"] == event["password"]]
            if len(matching) == 1:
                self.rows = [matching[0] | {"password": event["new_password"]}]
        return self._ended(event["rid"])

    def _facts(self) -> set[tuple]:
        now = {("name", row["username"], None, None) for row in self.rows}
        now |= {("admin", None, None, None) for row in self.rows if row["role"] == "admin"}
        logins = Counter((row["username"], row["password"]) for row in self.rows)
        return now | {("login", *login, copies) for login, copies in logins.items()}

    def _ended(self, at: int) -> Iterator[dict]:
        now = self._facts()
        for fact in [fact for fact in self.held if fact not in now]:
            since = self.held.pop(fact)
            if since < at:
                yield self._span(fact, since, at)
        for fact in now:
            self.held.setdefault(fact, at)

    def _span(self, fact: tuple, since: int, until: int | None) -> dict:
        kind, username, password, copies = fact
        return {"user_id": self.user_id, "fact": kind, "username": username, "password": password,
                "copies": copies, "since": since, "until": until}

    def finish(self) -> Iterator[dict]:
        """The spans that are still open, and the rows that are left."""
        for fact, since in self.held.items():
            yield self._span(fact, since, None)
        for row in self.rows:
            yield row | {"fact": "row"}


class AccountVersions(AccountRows):
    """The same, noting from when until when the account had which values, its password left out."""

    FIELDS = [column for column in ACCOUNT_COLUMNS if column != "password"]

    def _facts(self) -> set[tuple]:
        return {tuple(row[field] for field in self.FIELDS) for row in self.rows}

    def _span(self, fact: tuple, since: int, until: int | None) -> dict:
        return dict(zip(self.FIELDS, fact)) | {"fact": "version", "since": since, "until": until}


class AccountTrail(AccountRows):
    """The same, noting the username and role that an account went by, and which events changed its rows."""

    def apply(self, event: dict) -> Iterator[dict]:
        before = self._content()
        yield from super().apply(event)
        if self._content() != before:
            yield {"user_id": self.user_id, "fact": "change", "since": event["rid"]}

    def _content(self) -> Counter:
        return Counter(tuple(row.values()) for row in self.rows)

    def _facts(self) -> set[tuple]:
        """One username and role; either is None if the rows of the account disagree."""
        known = [{row[field] for row in self.rows} for field in ("username", "role")]
        return {tuple(values.pop() if len(values) == 1 else None for values in known)} if self.rows else set()

    def _span(self, fact: tuple, since: int, until: int | None) -> dict:
        return {"user_id": self.user_id, "fact": "identity", "username": fact[0], "role": fact[1], "since": since, "until": until}


def account_spans(events: DataFrame, rows_of: type[AccountRows] = AccountRows) -> DataFrame:
    """Apply all events to their account ids.

    Events arrive sorted by account and request, so a task holds only the rows of
    the account at hand, however many events it has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account = None
        for batch in batches:
            spans = []
            for event in batch.to_pylist():
                if account is None or event["user_id"] != account.user_id:
                    if account is not None:
                        spans.extend(account.finish())
                    account = rows_of(event["user_id"])
                spans.extend(account.apply(event))
            yield pa.RecordBatch.from_pylist(spans, schema=arrow_schema)
        if account is not None:
            yield pa.RecordBatch.from_pylist(list(account.finish()), schema=arrow_schema)

    arrow_types = {"long": pa.int64(), "string": pa.string()}
    arrow_schema = pa.schema([(name, arrow_types[dtype]) for name, dtype in map(str.split, SPANS.split(", "))])
    return events.repartition("user_id").sortWithinPartitions("user_id", "rid").mapInArrow(run, SPANS)


def _events(accepted: DataFrame) -> DataFrame:
    """What accepted requests do to the rows of account ids."""
    creates = F.col("action").isin(NEW_ACCOUNT_ACTIONS)
    is_admin = F.col("action") == "add_admin"
    removes = F.col("action").isin("delete_account", "remove_account")
    return accepted.select(
        F.when(creates, F.col("new_id")).when(F.col("action") == "remove_account", F.col("target"))
        .otherwise(F.col("user_id")).alias("user_id"),
        "rid", "session_id",
        F.when(creates, "add_row").when(removes, "remove").otherwise(F.col("action")).alias("action"),
        F.when(F.col("action") == "change_username", F.col("new_username")).otherwise(F.col("username"))
        .alias("username"),
        "password", "new_password",
        F.when(is_admin, F.col("username")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(is_admin, F.lit("")).otherwise(F.col("last_name")).alias("last_name"),
        F.when(creates, F.lit(NO_TEAM)).otherwise(F.col("team")).cast("long").alias("team_id"),
        F.when(is_admin, "admin").otherwise("user").alias("role"),
    )


def _within(spans: DataFrame, kind: str) -> DataFrame:
    return spans.filter(F.col("fact") == kind).select("user_id", "username", "password", "copies", "since", "until")


def _holds() -> Column:
    """Whether a span covers the request it is joined with."""
    return (F.col("since") < F.col("rid")) & (F.col("until").isNull() | (F.col("rid") < F.col("until")))


def _accepted(steps: DataFrame, spans: DataFrame, quiet_names: DataFrame) -> DataFrame:
    """The steps whose names are free and whose acting admin has admin rights at that time."""
    by_admin = F.col("action").isin("add_admin", "remove_account")
    admins = _within(spans, "admin").select(F.col("user_id").alias("admin_id"), "since", "until")
    allowed = steps.filter(by_admin).join(
        admins, (F.col("user_id") == F.col("admin_id")) & _holds(), "left_semi")
    steps = steps.filter(~by_admin).unionByName(allowed).filter(
        (F.col("action") != "remove_account") | (F.col("target") != F.col("user_id")))

    claim = F.when(F.col("action").isin(NEW_ACCOUNT_ACTIONS), F.col("username")).when(
        F.col("action") == "change_username", F.col("new_username"))
    claims = steps.select("rid", claim.alias("name")).filter(F.col("name").isNotNull())
    never = F.lit(2**63 - 1)
    held = _within(spans, "name").select(
        F.col("username").alias("name"), F.col("since").alias("rid"), F.coalesce("until", never).alias("until"))
    timeline = held.unionByName(quiet_names.select(
        "name", F.lit(BEFORE_ALL).cast("long").alias("rid"), never.alias("until"))
    ).unionByName(claims.select("name", "rid", F.lit(None).cast("long").alias("until")))
    earlier = Window.partitionBy("name").orderBy("rid").rangeBetween(Window.unboundedPreceding, -1)
    taken = timeline.withColumn("held_until", F.max("until").over(earlier)).filter(
        F.col("until").isNull() & (F.col("held_until") > F.col("rid"))).select("rid")
    return steps.join(taken, "rid", "left_anti")


def _changes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Request and account of the events that only one of two turns has."""
    key = ["rid", "user_id"]
    both = a.select(*key, F.lit(1).alias("side")).unionByName(b.select(*key, F.lit(-1).alias("side")))
    return both.groupBy(*key).agg(F.sum("side").alias("side")).filter(F.col("side") != 0).drop("side")


def _settle(accounts: DataFrame, steps: DataFrame, reachable: DataFrame,
            acting: Callable[[DataFrame, DataFrame], DataFrame],
            guess: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All events that take effect, what accounts held then, and the stored rows that no step reaches.

    ``reachable`` has the account ids that steps can act on, and ``acting`` gives
    the steps of whole sessions with their acting user_id, from what accounts held in the last turn.
    ``guess`` gives likely ones for the first turn, from the stored rows; the nearer they are, the fewer
    turns follow, and the result is the same.
    """
    stored = accounts.select(*ACCOUNT_COLUMNS)
    quiet = stored.join(reachable, "user_id", "left_anti")
    quiet_names = materialize(quiet.select(F.col("username").alias("name")).distinct().join(
        steps.select(F.explode(F.array("username", "new_username")).alias("name")).distinct(), "name", "left_semi"))
    none = F.lit(None)
    start = materialize(stored.join(reachable, "user_id", "left_semi").select(
        "user_id", F.lit(BEFORE_ALL).cast("long").alias("rid"), none.cast("long").alias("session_id"),
        F.lit("add_row").alias("action"), "username", "password", none.cast("string").alias("new_password"),
        "first_name", "last_name", "team_id", "role"))

    def decide(asked: DataFrame, spans: DataFrame) -> DataFrame:
        return materialize(_events(_accepted(acting(asked, spans), spans, quiet_names)).select(*EVENT_COLUMNS))

    spans = materialize(account_spans(start))
    applied = start.limit(0)
    if guess is not None:
        applied = materialize(_events(_accepted(guess(start), spans, quiet_names)).select(*EVENT_COLUMNS))
        spans = materialize(account_spans(start.unionByName(applied)))
    while True:
        decided = decide(steps, spans)
        changes = materialize(_changes(applied, decided))
        if changes.count() * PARTIAL_BELOW <= decided.count():
            break
        applied = decided
        spans = materialize(account_spans(start.unionByName(applied)))
    return *_settle_rest(steps, start, spans, decided, applied, changes, decide), quiet


def _settle_rest(
    steps: DataFrame, start: DataFrame, spans: DataFrame, decided: DataFrame, applied: DataFrame, changes: DataFrame,
    decide: Callable[[DataFrame, DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """All events that take effect and what accounts held then, from a turn that changed few events.

    ``spans`` come from the events ``applied``, and ``decided`` from these spans. They stay
    right for accounts without changed events, and for sessions that name no other account.
    """
    events, current = decided, spans
    settled = changes.isEmpty()
    while not settled:
        changed = changes.select("user_id")
        again = materialize(account_spans(start.unionByName(events).join(changed, "user_id", "left_semi")))
        current = spans.join(changed, "user_id", "left_anti").unionByName(again)

        # Log-ins and claims name the accounts they depend on, and who acts in a session has logged in.
        names = materialize(
            spans.join(changed, "user_id", "left_semi").unionByName(again).select("username").distinct())
        mentions = steps.select("session_id", F.explode(F.array("username", "new_username")).alias("username"))
        concerned = mentions.join(names, "username", "left_semi").select("session_id")
        if "user_id" in steps.columns:  # requests tell who acts
            concerned = concerned.unionByName(steps.join(changed, "user_id", "left_semi").select("session_id"))
        in_concerned = F.col("session_id").eqNullSafe(F.col("concerned"))
        asked = materialize(steps.join(concerned.select(F.col("session_id").alias("concerned")), in_concerned, "left_semi"))
        asked_names = asked.select(F.explode(F.array("username", "new_username")).alias("username")).distinct()
        known = materialize(current.filter("fact = 'admin'").unionByName(
            current.filter("fact IN ('name', 'login')").join(asked_names, "username", "left_semi")))

        events = decided.join(
            asked.select(F.col("session_id").alias("concerned")), in_concerned, "left_anti").unionByName(decide(asked, known))
        before, changes = changes, materialize(_changes(applied, events))
        settled = _changes(before, changes).isEmpty()
    return start.unionByName(events), current


def _final(settled: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """The accounts table after all events."""
    _, spans, quiet = settled
    return spans.filter(F.col("fact") == "row").select(*ACCOUNT_COLUMNS).unionByName(quiet)


def _steps(rows: DataFrame, valid_teams: DataFrame) -> DataFrame:
    """Steps with typed ids parsed; those that are wrong whatever the table holds are left out."""
    parsed = rows.withColumn("team", parse_int_text(F.col("team_input"))).withColumn(
        "target", parse_int_text(F.col("target_input"))).drop("team_input", "target_input")
    teams = valid_teams.select(F.col("team_id").alias("team")).filter(F.col("team") != NO_TEAM).distinct()
    to_team = parsed.filter(F.col("action") == "change_team").join(teams, "team", "left_semi")
    well_formed = (
        F.when(F.col("action") == "sign_up", F.col("new_id").isNotNull() & complete_sign_up())
        .when(F.col("action") == "add_admin",
              F.col("new_id").isNotNull() & non_empty(F.col("username")) & non_empty(F.col("password")))
        .when(F.col("action") == "change_password", F.col("new_password") == F.col("confirm_password"))
        .when(F.col("action") == "change_username", non_empty(F.col("new_username")))
        .when(F.col("action") == "remove_account", F.col("target").isNotNull())
        .otherwise(F.col("action").isin("delete_account", "log_in")))
    return materialize(to_team.select(parsed.columns).unionByName(parsed.filter(well_formed)))


def _can_act() -> Column:
    return F.col("user_id").isNotNull() | (F.col("action") == "sign_up")


def replay(accounts: DataFrame, requests: DataFrame, valid_teams: DataFrame) -> DataFrame:
    """The accounts table after applying every request alone, in request_id order.

    Accounts created on the way act, change and go like any other.
    """
    changing = distinct_requests(requests.filter(F.col("action").isin(MUTATING_ACTIONS)))
    steps = _steps(changing.select(
        F.col("request_id").alias("rid"), F.col("request_id").alias("session_id"), "action", "user_id",
        new_account_id(F.col("request_id")).alias("new_id"),
        *TEXTS, "confirm_password", "new_username", "team_input", "target_input"), valid_teams).filter(_can_act())
    reachable = steps.select(F.explode(F.array("user_id", "new_id", "target")).alias("user_id")).distinct()
    return _final(_settle(accounts, steps, reachable, lambda asked, spans: asked))


def replay_sessions(accounts: DataFrame, console_steps: DataFrame, valid_teams: DataFrame) -> DataFrame:
    """The accounts table after applying every console step alone, in step_id order.

    A session acts as the account of its last successful log-in, which needs
    exactly one row with the typed credentials at that time. New accounts get the
    id that the console drew, even one that another account holds.
    """
    return _final(_settle_sessions(accounts, console_steps, valid_teams))


def account_history(accounts: DataFrame, console_steps: DataFrame, valid_teams: DataFrame) -> DataFrame:
    """Every version of every account, from the step that made it to the step that ended it.

    Both are NULL where a version was there before the first step or is after the
    last. Passwords are left out, so a new password makes no new version.
    """
    events, _, quiet = _settle_sessions(accounts, console_steps, valid_teams)
    never = F.lit(None).cast("long")
    versions = account_spans(events, AccountVersions).filter("fact = 'version'").select(
        *AccountVersions.FIELDS, F.nullif("since", F.lit(BEFORE_ALL)).alias("from_step"), F.col("until").alias("to_step"))
    versions = versions.unionByName(quiet.select(
        *AccountVersions.FIELDS, never.alias("from_step"), never.alias("to_step")).distinct())
    typed = console_steps.groupBy("step_id").agg(F.min("typed_at").alias("at"))
    for end in ("from", "to"):
        versions = versions.join(
            typed.select(F.col("step_id").alias(f"{end}_step"), F.col("at").alias(f"{end}_time")), f"{end}_step", "left")
    return versions.select(*AccountVersions.FIELDS, "from_step", "from_time", "to_step", "to_time")


def accounts_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Accounts as they were after given steps: ``moments`` has user_id and step, each account as often as needed."""
    held = (F.col("from_step").isNull() | (F.col("from_step") <= F.col("step"))) & (
        F.col("to_step").isNull() | (F.col("to_step") > F.col("step")))
    return moments.join(history, "user_id").filter(held).select("step", *AccountVersions.FIELDS)


def audit_trail(accounts: DataFrame, console_steps: DataFrame, valid_teams: DataFrame) -> DataFrame:
    """Who acted in every console step, by which username and in which role, and whether it took effect.

    A log-in takes effect when it succeeds, and then belongs to the account it opens. Steps
    that change accounts take effect when the accounts table differs afterwards; for
    others took_effect is NULL. Username and role are those just before the step.
    """
    steps = console_steps.dropDuplicates(["step_id"])
    events, spans, _ = _settle_sessions(accounts, console_steps, valid_teams)
    trail = materialize(account_spans(events, AccountTrail))
    typed = steps.filter(F.col("action") == "log_in").select(F.col("step_id").alias("rid"), "username", "password")
    before = Window.partitionBy("session_id").orderBy("rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acted = steps.select(F.col("step_id").alias("rid"), "session_id", "typed_at", "action").join(
        _successful_logins(typed, spans), "rid", "left").withColumn("user_id", F.last("logged_in", ignorenulls=True).over(before))

    # Each step finds the identity that its account took on last; one that had ended by then doesn't count.
    taken_on = trail.filter("fact = 'identity'").select(
        "user_id", F.col("since").alias("rid"), F.struct("username", "role", "until").alias("identity"))
    earlier = Window.partitionBy("user_id").orderBy("rid").rangeBetween(Window.unboundedPreceding, -1)
    known = acted.filter("user_id IS NOT NULL").select("user_id", "rid", F.lit(True).alias("is_step")).unionByName(
        taken_on, allowMissingColumns=True).withColumn("last", F.last("identity", ignorenulls=True).over(earlier))
    known = known.filter("is_step AND (last.until IS NULL OR last.until >= rid)").select("rid", "last.username", "last.role")
    changes = trail.filter("fact = 'change'").select(F.col("since").alias("rid"), F.lit(True).alias("changed"))
    took_effect = F.when(F.col("action") == "log_in", F.col("logged_in").isNotNull()).when(
        F.col("action").isin(MUTATING_ACTIONS), F.col("changed").isNotNull())
    return acted.join(known, "rid", "left").join(changes, "rid", "left").select(
        F.col("rid").alias("step_id"), "session_id", "typed_at", "action", "user_id", "username", "role",
        took_effect.alias("took_effect"))


def _successful_logins(typed: DataFrame, spans: DataFrame) -> DataFrame:
    """rid and logged_in (an account id) of the log-ins that exactly one row matched at that time."""
    held = _within(spans, "login")
    logins = typed.select("rid", "username", "password").join(held, ["username", "password"]).filter(_holds())
    return logins.groupBy("rid").agg(
        F.sum("copies").alias("rows"), F.max("user_id").alias("logged_in")).filter(F.col("rows") == 1).drop("rows")


def _settle_sessions(
    accounts: DataFrame, console_steps: DataFrame, valid_teams: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    changing = console_steps.filter(F.col("action").isin("log_in", *MUTATING_ACTIONS)).dropDuplicates(["step_id"])
    steps = _steps(changing.select(
        F.col("step_id").alias("rid"), "session_id", "action", F.col("new_user_id").alias("new_id"),
        *TEXTS, "confirm_password", "new_username", "team_input", "target_input"), valid_teams)
    typed = steps.filter(F.col("action") == "log_in")
    reachable = accounts.join(typed, ["username", "password"], "left_semi").select("user_id").unionByName(
        steps.select(F.explode(F.array("new_id", "target")).alias("user_id"))).distinct()

    def act(asked: DataFrame, opened: DataFrame) -> DataFrame:
        before = Window.partitionBy("session_id").orderBy("rid").rowsBetween(Window.unboundedPreceding, -1)
        known = asked.join(opened, "rid", "left").withColumn("user_id", F.last("logged_in", ignorenulls=True).over(before))
        return known.drop("logged_in").filter((F.col("action") != "log_in") & _can_act())

    def acting(asked: DataFrame, spans: DataFrame) -> DataFrame:
        return act(asked, _successful_logins(asked.filter(F.col("action") == "log_in"), spans))

    def guess(start: DataFrame) -> DataFrame:
        """Steps as if every log-in opened the account that last took its username, whatever the password."""
        taken = start.select("username", "rid", F.col("user_id").alias("owner")).unionByName(
            steps.filter(F.col("action").isin(NEW_ACCOUNT_ACTIONS)).select("username", "rid", F.col("new_id").alias("owner")))
        earlier = Window.partitionBy("username").orderBy("rid")
        opened = typed.select("username", "rid").unionByName(taken, allowMissingColumns=True).withColumn(
            "logged_in", F.last("owner", ignorenulls=True).over(earlier)).filter("owner IS NULL").select("rid", "logged_in")
        return act(steps, opened)

    return _settle(accounts, steps, reachable, acting, guess)
