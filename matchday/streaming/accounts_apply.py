"""Keeping the accounts table current from the request stream.

Each micro-batch leaves out requests that earlier ones applied, and replays the
others, one at a time in request order, against the accounts version they follow
on. A request whose id is below some already applied goes back to the last
version before it, and everything since is replayed with it, so the table never
depends on the order in which files arrive. The new version, the batch's requests
and the progress are published in one commit of the versioned store: a batch that
runs again finds nothing new, and readers always see a complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchday.operators.accounts import ACCOUNT_COLUMNS
from matchday.operators.replay import replay
from matchday.sources import store

# One row for each applied batch: its requests, the highest id applied by then,
# and the accounts version it left, null once an earlier request came after it.
PROGRESS = "apply_progress"
PROGRESS_SCHEMA = "requests string, high_water long, accounts string"


def _progress(spark: SparkSession, root: str) -> list[tuple[str, int, str | None]]:
    try:
        rows = store.read_current(spark, root, PROGRESS).orderBy("requests").collect()
    except FileNotFoundError:
        return []
    return [tuple(row) for row in rows]


def current_accounts(spark: SparkSession, root: str, initial: DataFrame) -> DataFrame:
    try:
        return store.read_current(spark, root, "accounts").select(*ACCOUNT_COLUMNS)
    except FileNotFoundError:
        return initial.select(*ACCOUNT_COLUMNS)


def apply_batch(root: str, initial: DataFrame, valid_teams: DataFrame):
    """The foreachBatch function that applies one micro-batch of requests."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _progress(spark, root)
        fresh = batch.dropDuplicates(["request_id"])
        applied = spark.read.schema(batch.schema).parquet(*[row[0] for row in done]) if done else None
        if applied is not None:
            fresh = fresh.join(applied.select("request_id"), "request_id", "left_anti").select(batch.columns)
        landed = store.write_version(fresh, root, "applied_requests")
        fresh = spark.read.schema(batch.schema).parquet(landed)
        low, high = fresh.agg(F.min("request_id"), F.max("request_id")).first()
        if low is None:
            return
        done = [(requests, top, version if top < low else None) for requests, top, version in done]
        base = max((row for row in done if row[2]), key=lambda row: row[1], default=None)
        accounts = (spark.read.parquet(base[2]) if base else initial).select(*ACCOUNT_COLUMNS)
        if applied is not None:
            since = applied.where(F.col("request_id") > base[1]) if base else applied
            fresh = fresh.unionByName(since)
        version = store.write_version(replay(accounts, fresh, valid_teams), root, "accounts")
        done.append((landed, max([high, *(row[1] for row in done)]), version))
        progress = store.write_version(spark.createDataFrame(done, PROGRESS_SCHEMA), root, PROGRESS)
        store.commit(spark, root, {"accounts": (version, None), PROGRESS: (progress, None)})

    return apply


def start(stream: DataFrame, root: str, checkpoint: str, initial: DataFrame, valid_teams: DataFrame,
          available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply_batch(root, initial, valid_teams)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
