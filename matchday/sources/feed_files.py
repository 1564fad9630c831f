"""Feed documents saved as JSON files, read into the stored-table shape.

Saved standings documents are read with the declared nested schema. A
document that carries no fetch id or fetch time gets them from its file: a
hash of the file path and the document itself, since a file may hold many, and
the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas


def read_standings_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Standings documents from JSON files (one per line, or one per file with ``multiline``).

    Text that isn't valid JSON becomes a document of its own without a response, which
    reports hold back.
    """
    unreadable = "_unreadable"
    schema = T.StructType([*schemas.STANDINGS_DOC.fields, T.StructField(unreadable, T.StringType())])
    raw = (
        spark.read.schema(schema).option("columnNameOfCorruptRecord", unreadable)
        .option("multiLine", multiline).json(path))
    own_id = F.xxhash64("_metadata.file_path", *schema.fieldNames())
    return raw.select(
        F.coalesce(F.col("fetch_id"), own_id).alias("fetch_id"),
        F.coalesce(F.col("fetched_at"), F.col("_metadata.file_modification_time")).alias("fetched_at"),
        *[c for c in schemas.STANDINGS_DOC.fieldNames() if c not in ("fetch_id", "fetched_at")],
    )


def read_player_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Saved players API pages, one response per file, as (page_id, fetched_at, body).

    The body is kept as text and parsed later with the declared schema, so
    truncated or invalid files are classified instead of failing the read.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
