"""Stream jobs run to the end of the available request log.

Each job keeps its checkpoint and output under one folder; run it again
with the same folder and it resumes, applying only what is new.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import job_dir
from matchday.sources import tables
from matchday.streaming import requests as rs
from matchday.streaming import visits

REQUEST_LOG = "account_requests.parquet"

INGEST_COLUMNS = rs.REQUEST_COLUMNS + ["team_id", "target_id"]


def requests_stream_ingest(
    spark: SparkSession, base: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = REQUEST_LOG,
) -> DataFrame:
    """Land the request log as a clean request table; returns the table."""
    root = out_root or job_dir(spark, "requests")
    stream = rs.request_stream(spark, base, file_glob, max_files_per_trigger)
    table = os.path.join(root, "requests")
    rs.run_to_end(rs.ingest(stream, table, os.path.join(root, "_checkpoint")))
    return rs.landed_requests(spark, table).select(*INGEST_COLUMNS)


def user_visits(
    spark: SparkSession, base: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = REQUEST_LOG, pause_minutes: int = 30,
) -> DataFrame:
    """Every user's visits: requests that follow each other within less than ``pause_minutes``."""
    root = out_root or job_dir(spark, "visits")
    stream = rs.request_stream(spark, base, file_glob, max_files_per_trigger)
    path = os.path.join(root, "slots")
    rs.run_to_end(rs.ingest(
        stream, os.path.join(root, "requests"), os.path.join(root, "_checkpoint"),
        also=lambda landed, batch: visits.write_slots(landed, batch, path, pause_minutes)))
    return visits.visits(spark, path, pause_minutes)


def login_failures_windowed(
    spark: SparkSession, base: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = REQUEST_LOG, accounts_dir: str | None = None,
) -> DataFrame:
    """Log-in attempts and failures per username in 10-minute windows with a failure.

    ``accounts_dir`` holds the stored accounts; it defaults to ``base``.
    """
    root = out_root or job_dir(spark, "login_failures")
    stream = rs.request_stream(spark, base, file_glob, max_files_per_trigger)
    counts = rs.login_failure_counts(stream, tables.accounts(spark, accounts_dir or base))
    path = os.path.join(root, "updates")
    rs.run_to_end(rs.start_upserts(counts, path, os.path.join(root, "_checkpoint")))
    current = rs.read_upserts(spark, path, ["window_start", "window_end", "username"])
    return current.filter(F.col("failures") > 0).select(
        "window_start", "window_end", "username", "attempts", "failures"
    )


def action_counts_hourly(
    spark: SparkSession, base: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = REQUEST_LOG,
) -> DataFrame:
    """Requests and distinct users per action and hour."""
    root = out_root or job_dir(spark, "action_counts")
    key = ["window_start", "window_end", "action"]
    requests_path = os.path.join(root, "requests")
    users_path = os.path.join(root, "users")
    q1 = rs.start_upserts(
        rs.action_request_counts(rs.request_stream(spark, base, file_glob, max_files_per_trigger)),
        requests_path, os.path.join(root, "_checkpoint_requests"),
    )
    q2 = rs.start_upserts(
        rs.action_user_counts(rs.request_stream(spark, base, file_glob, max_files_per_trigger)),
        users_path, os.path.join(root, "_checkpoint_users"),
    )
    rs.run_to_end(q1)
    rs.run_to_end(q2)
    reqs = rs.read_upserts(spark, requests_path, key)
    try:
        users = rs.read_upserts(spark, users_path, key)
    except AnalysisException as missing:  # no request had a user
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        users = reqs.select(*key).withColumn("users", F.lit(0).cast("long")).limit(0)
    joined = reqs.join(users, key, "left")
    return joined.select(*key, "requests", F.coalesce(F.col("users"), F.lit(0).cast("long")).alias("users"))


def account_requests_stream_apply(
    spark: SparkSession, base: str, out_root: str | None = None, max_files_per_trigger: int | None = None,
    file_glob: str = REQUEST_LOG, accounts_dir: str | None = None,
) -> DataFrame:
    """Apply the request stream to the accounts table; returns the current accounts table.

    ``accounts_dir`` holds the stored accounts and standings feed; it
    defaults to ``base``, the folder of the request log.
    """
    from matchday.operators.accounts import latest_season_teams
    from matchday.plans.standings import current_standings
    from matchday.session import shared_dir
    from matchday.sources import store
    from matchday.streaming import accounts_apply

    shared_dir(spark)
    tables_dir = accounts_dir or base
    root = out_root or job_dir(spark, "accounts_stream")
    teams = latest_season_teams(current_standings(spark, tables_dir)).checkpoint()
    initial = tables.accounts(spark, tables_dir)
    stream = rs.request_stream(spark, base, file_glob, max_files_per_trigger)
    rs.run_to_end(accounts_apply.start(stream, root, os.path.join(root, "_checkpoint"), initial, teams))
    return accounts_apply.current_accounts(spark, root, initial)
