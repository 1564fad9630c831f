"""Locating and reading the stored input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchday import schemas


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_table_stream(
    spark: SparkSession, base: str, names: str, schema: StructType, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet tables of folder ``base`` as a stream; ``names`` may hold wildcards.

    Each may be a single file or a folder of files. Spark takes a single file only from a
    path with a pattern in it, hence the braces.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(base, f"{{{names}}}"))


def standings_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "standings_docs", schemas.STANDINGS_DOC)


def player_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_pages", schemas.PLAYER_PAGE)


def squad_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "squad_csv_lines", schemas.SQUAD_CSV_LINE)


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts", schemas.ACCOUNT)


def account_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "account_requests", schemas.ACCOUNT_REQUEST)


def match_docs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_docs", schemas.MATCH_DOC)


def console_steps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "console_steps", schemas.CONSOLE_STEP)
