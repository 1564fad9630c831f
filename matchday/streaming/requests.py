"""The console request log read as a stream.

Every job checkpoints its progress and state, so a stopped job resumes
where it left off. The ingest job finds replayed rows (same request_id and
time) among those already landed. Aggregating jobs drop them by a
de-duplication whose state is bounded by an event-time watermark that accepts
rows up to 72 hours late.

Aggregating jobs run in update mode: each micro-batch emits the new value
of every window it changed, written idempotently to a folder named by the
batch id. The current table is the newest value of each key, so a batch
that is re-run after a failure overwrites its own folder and nothing is
counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchday import schemas
from matchday.functions import parse_int_text
from matchday.functions.time import utc_date
from matchday.sources.tables import read_table_stream

# A row exactly as late as the watermark is dropped, so it lies just behind 72 hours.
LATENESS = "72 hours 1 second"
REQUEST_COLUMNS = schemas.ACCOUNT_REQUEST.fieldNames()


def request_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The request log of ``source_dir`` as a stream with a declared schema."""
    return read_table_stream(spark, source_dir, file_glob, schemas.ACCOUNT_REQUEST, max_files_per_trigger)


def without_replays(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop replayed rows; de-duplication state is evicted behind the watermark."""
    return stream.withWatermark("requested_at", lateness).dropDuplicates(["request_id", "requested_at"])


def typed_requests(stream: DataFrame) -> DataFrame:
    """Requests with the typed team and target ids parsed, and their UTC day."""
    return stream.select(
        *REQUEST_COLUMNS,
        parse_int_text(F.col("team_input")).alias("team_id"),
        parse_int_text(F.col("target_input")).alias("target_id"),
        utc_date(F.col("requested_at")).alias("day"),
    )


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def landed_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """All requests landed so far."""
    schema = typed_requests(spark.createDataFrame([], schemas.ACCOUNT_REQUEST)).schema
    batches = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(batches).parquet(table_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], batches)


def ingest(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
    also: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Land clean, typed requests exactly once, however late, partitioned by UTC day.

    Each micro-batch has a folder of its own, which a batch that runs again
    replaces. Replayed requests are found among those landed on the same days by
    other batches, so no state grows and no late row is lost. A busy day is spread
    over several files. ``also`` is called with the requests that each batch landed and
    the batch's number; it may be called again for a batch that failed.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{table_path}/batch={batch_id}"
        fresh = typed_requests(batch).dropDuplicates(["request_id", "requested_at"])
        days = [row.day for row in batch.select(utc_date(F.col("requested_at")).alias("day")).distinct().collect()]
        landed = landed_requests(spark, table_path).where((F.col("batch") != batch_id) & F.col("day").isin(days))
        fresh = fresh.join(landed, ["day", "request_id", "requested_at"], "left_anti")
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
        if also is not None:
            also(landed_requests(spark, table_path).where(F.col("batch") == batch_id), batch_id)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _upsert_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(path, f"batch={batch_id}")
        )

    return write


def start_upserts(agg: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode aggregation into an idempotent per-batch folder sink."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_upsert_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_upserts(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest value of every key across the batch folders."""
    updates = spark.read.parquet(path)
    values = [c for c in updates.columns if c not in key and c not in ("batch_id", "batch")]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def login_attempts(stream: DataFrame, accounts: DataFrame) -> DataFrame:
    """Log-in requests with their outcome: success when exactly one stored row matches."""
    matches = accounts.groupBy("username", "password").agg(F.count(F.lit(1)).alias("matches"))
    logins = without_replays(stream.filter(F.col("action") == "log_in"))
    joined = logins.join(matches, ["username", "password"], "left")
    return joined.select(
        "requested_at", "username",
        (~F.coalesce(F.col("matches") == 1, F.lit(False))).alias("failed"),
    )


def login_failure_counts(stream: DataFrame, accounts: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Attempts and failures per typed username in tumbling windows."""
    attempts = login_attempts(stream, accounts)
    return attempts.groupBy(F.window("requested_at", window).alias("w"), "username").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("failed"), 1)).alias("failures"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "username", "attempts", "failures",
    )


def action_request_counts(stream: DataFrame, window: str = "1 hour") -> DataFrame:
    """Requests per action in tumbling windows."""
    return without_replays(stream).groupBy(F.window("requested_at", window).alias("w"), "action").agg(
        F.count(F.lit(1)).alias("requests")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "requests")


def action_user_counts(stream: DataFrame, window: str = "1 hour") -> DataFrame:
    """Distinct non-null users per action in tumbling windows.

    Streaming aggregations cannot count distinct values, so a second
    watermarked de-duplication keeps the first request of each user per
    window and action, and the aggregation counts those.
    """
    firsts = (
        stream.filter(F.col("user_id").isNotNull())
        .withWatermark("requested_at", LATENESS)
        .withColumn("w", F.window("requested_at", window))
        .dropDuplicates(["w", "action", "user_id"])
    )
    return firsts.groupBy("w", "action").agg(F.count(F.lit(1)).alias("users")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "users"
    )
