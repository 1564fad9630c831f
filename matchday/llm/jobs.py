"""Corpus jobs over a folder of tables: each applies one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (
    byte_bpe, collocations, jaccard_join, language, lexical_search, line_dedup, link_trust, mixing, neighbours,
    ngram_model, packing, passages, repetition,
)
from matchday.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKED_RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def rank_file(name: str = RANK_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = byte_bpe.encode(read_table(spark, tables, "documents"), rank_file())
    decoded = byte_bpe.decode(encoded, rank_file())
    return decoded.select(
        "doc_id", "n_tokens",
        sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document's text is to a model of six sevenths of them; the rest is held out."""
    docs = read_table(spark, tables, "documents")
    held_out = language.id_remainder(7) == 2
    model = ngram_model.train(docs.where(~held_out))
    scored = ngram_model.score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.drop("text").withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"), size=4, percent=85)


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, how many went as shared ones, and a digest of the text that stays."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, tables, "documents"), min_chars=40, min_documents=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn to balanced shares of sources, languages and topics, without their texts."""
    mixed = mixing.mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_chars", "mix_probability", "mix_weight")


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document's text and whether it is good enough to keep."""
    judged = repetition.judge_quality(read_table(spark, tables, "documents"))
    return judged.drop("text", "lang", "source", "n_chars")


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many went with repeated passages, and a digest of those that stay."""
    cleaned = passages.drop_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"), words=35)
    return cleaned.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"), "n_passages")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by profiles of two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, tables, "documents")
    held_out = language.id_remainder(3) == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    return language.predict_language(texts, profiles).drop("text")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by URL rules and by the links between hosts."""
    return link_trust.judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def collocations_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's phrases of two to five words that occur together most above chance."""
    return collocations.mine_phrases(read_table(spark, tables, "documents"), min_count=100, max_words=5, top=2000)


def item_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, to see where its text may have leaked."""
    return lexical_search.search_documents(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=10)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), rank_file(PACKED_RANK_FILE), END_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
