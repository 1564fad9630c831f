"""Reads over the accounts table: log-ins, admins, fans and data-quality checks.

The stored table is kept as it is (repeated rows, shared ids, no-team as
-1). Reports that speak of accounts work on its distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import strip_outer_blanks

NO_TEAM = -1
ACCOUNT_COLUMNS = ["user_id", "username", "password", "first_name", "last_name", "team_id", "role"]


def distinct_rows(accounts: DataFrame) -> DataFrame:
    """Identical repeated rows once; aggregated per task before the shuffle."""
    return accounts.select(*ACCOUNT_COLUMNS).distinct()


def distinct_requests(requests: DataFrame, action: str | None = None) -> DataFrame:
    """Requests with replayed copies (same request_id) once."""
    if action is not None:
        requests = requests.filter(F.col("action") == action)
    return requests.dropDuplicates(["request_id"])


def clean_users(accounts: DataFrame) -> DataFrame:
    """Typed users: no-team as NULL, repeated rows once, shared ids flagged.

    The id check counts distinct rows per user_id with an aggregate and
    joins the count back, so a heavily shared id is counted in parts
    before the shuffle and the join can be split by adaptive execution.
    """
    rows = distinct_rows(accounts)
    shared = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    flagged = rows.join(shared, "user_id", "left")
    return flagged.select(
        "user_id", "username", F.col("password").alias("credential"), "first_name", "last_name",
        F.when(F.col("team_id") != NO_TEAM, F.col("team_id")).alias("team_id"),
        "role", F.col("n").isNotNull().alias("id_conflict"),
    )


def credential_match(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide every log-in attempt: exactly one stored row must match.

    Stored rows are counted per (username, password) as stored, repeated
    rows included; typed values enter only as join keys, never as SQL
    text, and a NULL typed value matches nothing.
    """
    attempts = distinct_requests(requests, "log_in").select("request_id", "requested_at", "username", "password")
    matches = accounts.groupBy("username", "password").agg(
        F.count(F.lit(1)).alias("matches"),
        F.first(F.struct("user_id", "first_name", "last_name", "team_id", "role")).alias("row"),
    )
    joined = attempts.join(matches, ["username", "password"], "left")
    success = F.coalesce(F.col("matches") == 1, F.lit(False))

    def pick(field: str) -> Column:
        return F.when(success, F.col(f"row.{field}")).alias(field)

    return joined.select(
        "request_id", "requested_at", "username", success.alias("success"),
        pick("user_id"), pick("first_name"), pick("last_name"), pick("team_id"), pick("role"),
    )


def list_admins(accounts: DataFrame) -> DataFrame:
    """Administrator accounts without their credentials."""
    return (
        distinct_rows(accounts.filter(F.col("role") == "admin"))
        .select("user_id", "username", "first_name", "last_name", "team_id", "role")
    )


def users_without_team(accounts: DataFrame) -> DataFrame:
    """Ordinary users who have not picked a favourite team."""
    return (
        accounts.filter((F.col("role") != "admin") & (F.col("team_id") == NO_TEAM))
        .select(*ACCOUNT_COLUMNS)
        .distinct()
        .select("user_id", "username", "first_name", "last_name")
    )


def latest_season_teams(standings: DataFrame) -> DataFrame:
    """Team ids of the standings' latest season."""
    latest = standings.agg(F.max("season").alias("season"))
    return standings.join(latest, "season").select("team_id").distinct()


def stale_favourite_teams(accounts: DataFrame, standings: DataFrame) -> DataFrame:
    """Fans whose favourite team is not in the latest season's standings."""
    fans = distinct_rows(accounts).filter(F.col("team_id") != NO_TEAM)
    stale = fans.join(latest_season_teams(standings), "team_id", "left_anti")
    return stale.select("user_id", "username", "team_id")


def username_conflicts(accounts: DataFrame) -> DataFrame:
    """Accounts whose usernames collide once case and outer blanks are ignored."""
    rows = distinct_rows(accounts).withColumn("normalized", F.lower(strip_outer_blanks(F.col("username"))))
    groups = rows.groupBy("normalized").agg(F.count(F.lit(1)).alias("group_rows")).filter(
        F.col("group_rows") > 1
    )
    return rows.join(groups, "normalized").select("normalized", "user_id", "username", "group_rows")


def user_id_collisions(accounts: DataFrame) -> DataFrame:
    """User ids held by two or more different accounts, with their usernames."""
    return (
        distinct_rows(accounts)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rows_held"),
            F.array_sort(F.collect_list("username")).alias("usernames"),
        )
        .filter(F.col("rows_held") > 1)
    )


def latest_team_rows(standings: DataFrame) -> DataFrame:
    """Per team, its standings row of the latest season it appears in.

    Ties between leagues of that season go to the smaller league_id.
    """
    order = F.struct(F.col("season"), (-F.col("league_id")).alias("neg_league"))
    cols = [c for c in standings.columns if c != "team_id"]
    return standings.groupBy("team_id").agg(F.max_by(F.struct(*cols), order).alias("r")).select(
        "team_id", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def fans(accounts: DataFrame) -> DataFrame:
    """Distinct account rows that chose a favourite team."""
    return distinct_rows(accounts).filter(F.col("team_id") != NO_TEAM)


def fans_per_team(accounts: DataFrame, standings: DataFrame) -> DataFrame:
    """Number of distinct fans of each team, with its latest name."""
    counts = fans(accounts).groupBy("team_id").agg(F.count_distinct("user_id").alias("fans"))
    names = latest_team_rows(standings.select("team_id", "season", "league_id", "team"))
    return counts.join(names.select("team_id", "team"), "team_id", "left").select("team_id", "team", "fans")


FAVOURITE_STATS = [
    "league_id", "season", "rank", "team", "points", "played", "win", "draw", "loss",
    "win_pct", "goals_for_per_game", "goals_against_per_game", "home_win_pct", "away_win_pct",
]


def favourite_team_stats(accounts: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Every fan with the current statistics of their favourite team.

    The team side holds one row per team; a popular team is a hot key on
    the fan side only, which a broadcast or a split skewed join absorbs.
    """
    latest = latest_team_rows(team_stats.select("team_id", *FAVOURITE_STATS))
    return fans(accounts).select("user_id", "username", "team_id").join(latest, "team_id").select(
        "user_id", "username", "team_id", *FAVOURITE_STATS
    )


def favourite_team_squad(accounts: DataFrame, standings: DataFrame, squad: DataFrame) -> DataFrame:
    """Every fan with the squad of their team in the latest season it plays."""
    latest = latest_team_rows(standings.select("team_id", "season", "league_id")).select("team_id", "season")
    squad_now = squad.join(latest, ["team_id", "season"]).select(
        "team_id", "season", "position_group", "player_id", "name", "minutes", "goals", "conversion_rate"
    )
    return fans(accounts).select("user_id", "team_id").join(squad_now, "team_id").select(
        "user_id", "team_id", "season", "position_group", "player_id", "name", "minutes", "goals",
        "conversion_rate",
    )
