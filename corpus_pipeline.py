"""From raw documents to token ids for training a language model.

Each stage takes what its predecessor kept: good texts, without lines that many
documents share, one of each group of near duplicates, drawn to balanced shares of
sources, languages and topics, and encoded. Between stages the documents lie
in the shared folder as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import byte_bpe, jaccard_join, line_dedup, mixing, repetition
from matchday.llm.components import settle
from matchday.llm.jobs import rank_file
from matchday.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.judge_quality(docs).where("kept").select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; those left without any text go."""
    cleaned = line_dedup.drop_shared_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose runs of five words overlap by 80 %."""
    return jaccard_join.keep_one_of_each_group(docs, size=5, percent=80)


def balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A draw of documents with balanced shares of sources, languages and topics; those of rare kinds may repeat."""
    return mixing.mix_sources(docs, repeat=True).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs, rank_file())


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", balanced_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
