"""Fixed-schema tables registered in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: list[str] | None = None,
) -> bool:
    """Create a Parquet table with a fixed schema unless it exists; True if created."""
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{partitioned} LOCATION '{location}'"
    )
    return True


def append(df: DataFrame, name: str) -> None:
    """Append rows to a table, binding columns by name and casting to its types."""
    table = df.sparkSession.table(name)
    aligned = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])
    aligned.write.insertInto(name)
