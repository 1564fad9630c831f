"""Visits of users, kept current from the request stream.

A day is cut into slots as long as the pause that ends a visit, so all requests of a user
in one slot belong to the same visit. Each micro-batch adds its own slots to the table,
which can be summed in any order; only the pauses between slots remain to be
judged when the visits are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOT_COLUMNS = "user_id long, slot long, first timestamp, last timestamp, requests long, views long"


def slots(requests: DataFrame, pause_minutes: int) -> DataFrame:
    """First and last request, requests and views of every user in every slot."""
    slot = F.floor(F.unix_micros("requested_at") / F.lit(pause_minutes * 60_000_000)).alias("slot")
    return requests.filter(F.col("user_id").isNotNull()).groupBy("user_id", slot).agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count("*").alias("requests"),
        F.count(F.when(F.col("action").startswith("view_"), 1)).alias("views"))


def write_slots(landed: DataFrame, batch_id: int, path: str, pause_minutes: int) -> None:
    """Add the slots of one micro-batch; a batch that runs again replaces its own."""
    slots(landed, pause_minutes).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def visits(spark: SparkSession, path: str, pause_minutes: int) -> DataFrame:
    """All visits so far: slots of a user that follow each other within less than the pause."""
    merged = spark.read.schema(SLOT_COLUMNS).parquet(path).groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("views").alias("views"))
    order = Window.partitionBy("user_id").orderBy("slot")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = merged.withColumn("starts", F.coalesce(since >= pause_minutes * 60_000_000, F.lit(True)))
    numbered = starts.withColumn("visit", F.count(F.when(F.col("starts"), 1)).over(order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("requests").alias("requests"), F.sum("views").alias("views")).drop("visit")
