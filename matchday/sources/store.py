"""Versioned tables in a shared folder.

A table is a set of immutable version folders plus an append-only commit
log. Writing a new version never touches the folder a reader is using;
the new version becomes current only when its commit row is appended, and
one commit row can switch several tables at once. Jobs therefore never
overwrite their own input, and a failed job leaves the old version current.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
    ]
)

# Each task moves its files into place, not one process those of all tasks at the end. Until
# its commit row is there nobody reads a version, so a write that fails half-way does no harm.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def _new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_version(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    key: list[str] | None = None,
) -> str | tuple[str, dict]:
    """Write ``df`` as a new version folder of ``table``; returns its path.

    Partitioned writes are rebalanced on the partition columns first, so
    each partition folder gets few files while adaptive execution splits a
    partition value that holds an outsized share of the rows.

    With ``key``, the row count and the rows with a NULL key column are
    read back from the written files, and ``(path, {"rows": ...,
    "null_keys": ...})`` is returned.
    """
    path = os.path.join(root, table, _new_id())
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.mode("errorifexists").format(fmt).options(**MOVED_BY_TASKS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(path)
    if key:
        written = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
        return path, key_metrics(written, key)
    return path


def key_metrics(written: DataFrame, key: list[str]) -> dict:
    """Row count and rows with a NULL key column of a written version.

    Only the key columns are read back.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    row = written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(null_key, 1).otherwise(0)).alias("null_keys"),
    ).first()
    return {"rows": row["rows"] or 0, "null_keys": row["null_keys"] or 0}


def commit(spark: SparkSession, root: str, versions: dict[str, tuple[str, list[str] | None]]) -> str:
    """Make the given versions current together with one appended log row set."""
    commit_id = _new_id()
    rows = [(commit_id, name, path, list(parts or [])) for name, (path, parts) in versions.items()]
    (
        spark.createDataFrame(rows, LOG_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .json(os.path.join(root, "_commits"))
    )
    return commit_id


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every committed table under ``root``."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(os.path.join(root, "_commits"))
    except AnalysisException:
        log = spark.createDataFrame([], LOG_SCHEMA)
    return log.groupBy("table_name").agg(
        F.max_by(F.struct("path", "partition_by"), "commit_id").alias("v")
    ).select("table_name", "v.path", "v.partition_by")


def read_current(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of ``table``; raises if it was never committed."""
    rows = current_versions(spark, root).filter(F.col("table_name") == table).collect()
    if not rows:
        raise FileNotFoundError(f"table {table!r} has no committed version under {root}")
    return spark.read.format(fmt).load(rows[0]["path"])


def publish(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write and commit one table version; returns the committed table read back."""
    spark = df.sparkSession
    path = write_version(df, root, table, partition_by)
    commit(spark, root, {table: (path, partition_by)})
    return spark.read.parquet(path)
