import os

from pyspark.sql import functions as F
from matchday.operators import accounts as account_ops
from matchday.operators.accounts import latest_season_teams
from matchday.plans import streams as jobs
from matchday.plans.standings import current_standings
from matchday.sources import tables
from tests.helpers import assert_same_rows
from tests.replay_reference import parse_int
from tests.replay_reference import replay as reference_replay


def split_log(spark, base, folder, parts):
    """Write the request log as ``parts`` files by request_id range, in order."""
    reqs = tables.account_requests(spark, base)
    top = reqs.agg(F.max("request_id")).first()[0]
    step = top // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        reqs.filter((F.col("request_id") >= i * step) & (F.col("request_id") < (i + 1) * step)).coalesce(1) \
            .write.parquet(path)
        paths.append(path)
    return paths


def stage(spark, paths, source):
    """Expose the first files of the split log in ``source`` (one file per part)."""
    for path in paths:
        target = os.path.join(source, os.path.basename(path) + ".parquet")
        if not os.path.exists(target):
            name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
            os.link(os.path.join(path, name), target)


def test_ingest_is_exactly_once_across_restarts(spark, sf0001, scratch):
    parts = split_log(spark, sf0001, os.path.join(scratch, "parts"), 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out = os.path.join(scratch, "out")
    stage(spark, parts[:2], source)
    jobs.requests_stream_ingest(spark, source, out, 1, "*.parquet")
    stage(spark, parts, source)
    jobs.requests_stream_ingest(spark, source, out, 1, "*.parquet")
    got = jobs.requests_stream_ingest(spark, source, out, 1, "*.parquet")  # nothing new
    reqs = tables.account_requests(spark, sf0001).dropDuplicates(["request_id"])
    assert got.count() == reqs.count() == got.select("request_id").distinct().count()
    rows = {r.request_id: r for r in got.collect()}
    for r in reqs.collect():
        assert rows[r.request_id].team_id == parse_int(r.team_input)
        assert rows[r.request_id].target_id == parse_int(r.target_input)


def test_hourly_counts_match_batch_counts_after_restart(spark, sf0001, scratch):
    parts = split_log(spark, sf0001, os.path.join(scratch, "parts"), 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out = os.path.join(scratch, "out")
    stage(spark, parts[:1], source)
    jobs.action_counts_hourly(spark, source, out, 1, "*.parquet")
    stage(spark, parts, source)
    got = jobs.action_counts_hourly(spark, source, out, 1, "*.parquet")
    reqs = account_ops.distinct_requests(tables.account_requests(spark, sf0001))
    want = reqs.groupBy(F.window("requested_at", "1 hour").alias("w"), "action").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users")
    ).select("w.start", "w.end", "action", "requests", "users")
    assert_same_rows(got.collect(), want.collect())


def test_login_failures_match_batch_credential_check(spark, sf0001, scratch):
    parts = split_log(spark, sf0001, os.path.join(scratch, "parts"), 2)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out = os.path.join(scratch, "out")
    stage(spark, parts, source)
    got = jobs.login_failures_windowed(spark, source, out, 1, "*.parquet", accounts_dir=sf0001)
    got = got.select("window_start", "window_end", "username", "attempts", "failures")
    # The accounts for the stream job come from the same folder as the log.
    matches = account_ops.credential_match(tables.accounts(spark, sf0001), tables.account_requests(spark, sf0001))
    want = matches.groupBy(F.window("requested_at", "10 minutes").alias("w"), "username").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(~F.col("success"), 1)).alias("failures")
    ).filter("failures > 0").select("w.start", "w.end", "username", "attempts", "failures")
    assert_same_rows(got.collect(), want.collect())


def test_stream_apply_equals_sequential_replay_across_restarts(spark, sf0001, scratch):
    parts = split_log(spark, sf0001, os.path.join(scratch, "parts"), 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    out = os.path.join(scratch, "out")
    stage(spark, parts[:1], source)
    jobs.account_requests_stream_apply(spark, source, out, 1, "*.parquet", accounts_dir=sf0001)
    stage(spark, parts, source)
    got = jobs.account_requests_stream_apply(spark, source, out, 1, "*.parquet", accounts_dir=sf0001)
    acc = tables.accounts(spark, sf0001)
    teams = latest_season_teams(current_standings(spark, sf0001))
    want = reference_replay(
        [tuple(r) for r in acc.collect()],
        [r.asDict() for r in tables.account_requests(spark, sf0001).collect()],
        {r.team_id for r in teams.collect()},
    )
    assert_same_rows(got.collect(), want)


def late_log(spark, base, folder):
    """The request log in two files with interleaved ids, the second also with rows long behind the first's."""
    reqs = tables.account_requests(spark, base)
    for i in range(2):
        reqs.filter(F.col("request_id") % 2 == 1 - i).coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
    return [os.path.join(folder, f"part-{i}") for i in range(2)]


def test_requests_land_however_late_and_in_any_order(spark, sf0001, scratch):
    parts = late_log(spark, sf0001, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    stage(spark, parts, source)
    got = jobs.requests_stream_ingest(spark, source, os.path.join(scratch, "out"), 1, "*.parquet")
    want = tables.account_requests(spark, sf0001).select("request_id").distinct()
    assert sorted(r[0] for r in got.select("request_id").collect()) == sorted(r[0] for r in want.collect())


def test_accounts_do_not_depend_on_the_order_of_files(spark, sf0001, scratch):
    parts = late_log(spark, sf0001, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    stage(spark, parts, source)
    got = jobs.account_requests_stream_apply(spark, source, os.path.join(scratch, "out"), 1, "*.parquet", sf0001)
    once = jobs.account_requests_stream_apply(spark, sf0001, os.path.join(scratch, "once"))
    assert_same_rows(got.collect(), once.collect())


def save_in_folders(spark, base, scratch):
    """The accounts and the request log as tables that are folders of several files."""
    for name in ("accounts", "account_requests"):
        tables.read_table(spark, base, name).repartition(3).write.parquet(tables.table_path(scratch, name))
    return scratch


def test_hourly_counts_read_a_log_saved_in_a_folder(spark, sf0001, scratch):
    got = jobs.action_counts_hourly(spark, save_in_folders(spark, sf0001, scratch))
    assert_same_rows(got.collect(), jobs.action_counts_hourly(spark, sf0001).collect())


def test_login_failures_read_a_log_saved_in_a_folder(spark, sf0001, scratch):
    got = jobs.login_failures_windowed(spark, save_in_folders(spark, sf0001, scratch))
    assert_same_rows(got.collect(), jobs.login_failures_windowed(spark, sf0001).collect())


def test_visits_read_a_log_saved_in_a_folder(spark, sf0001, scratch):
    got = jobs.user_visits(spark, save_in_folders(spark, sf0001, scratch))
    assert_same_rows(got.collect(), jobs.user_visits(spark, sf0001).collect())
