"""Connected components of a graph by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchday.llm.hash_arrays import new_folder


def settle(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared folder and read it back, so later plans start from the file."""
    folder = new_folder(frame, "settled")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it can reach) for links with columns one and two.

    In each round every node joins its smallest neighbour, if that is smaller, and
    the neighbour's own choice after it; links are then drawn between what is left.
    At least half of the linked nodes go in a round.
    """
    both = links.select("one", "two").union(links.select("two", "one"))
    left = settle(both.where("one != two").distinct())
    found = left.select(F.col("one").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        first = left.groupBy(F.col("one").alias("node")).agg(F.min("two").alias("to"))
        first = first.select("node", F.least("node", "to").alias("to"))
        for _ in range(2):
            after = first.select(F.col("node").alias("to"), F.col("to").alias("next"))
            first = first.join(after, "to").select("node", F.col("next").alias("to"))
        joined = settle(first)
        found = found.join(joined.select(F.col("node").alias("component"), "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
        ends = [joined.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in ("one", "two")]
        drawn = left.join(ends[0], "one").join(ends[1], "two").select(F.col("one_to").alias("one"), F.col("two_to").alias("two"))
        count = Observation()
        left = settle(drawn.where("one != two").distinct().observe(count, F.count("*").alias("links")))
        if not count.get["links"]:
            return settle(found)
