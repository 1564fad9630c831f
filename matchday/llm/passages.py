"""Removal of long passages that occur more than once in a corpus.

Runs of k words are the edges of a De Bruijn graph, from their first k-1 words to
their last. Edges seen more than once form its repeated part. Each document
compacts its own repeated edges into stretches, kept with their text and place.
Spark joins find where one stretch is followed by one other only, and compact
these into paths, the repeated passages. Places that only seem equal are told
apart by a second hash. What the paths cover at the places left is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components
from matchday.llm.frames import map_documents
from matchday.llm.hash_arrays import HashArrays, count_keys, new_folder, shard_bits, store_rows
from matchday.llm.repetition import covered
from matchday.llm.words import Words, cut, mix, pieces, windows


# Places of one stretch that are joined with its path in one go.
JOINED_PLACES = 4096


def word_runs(found: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every run of ``words`` words, and the index of its first word."""
    return windows(found.hashes(), found.first, words)


def stretches(
    keys: np.ndarray, at: np.ndarray, counts: np.ndarray, text_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated edges next to each other in one text with equal counts.

    Returns the index of each stretch's first edge, its number of edges and its key.
    """
    held = np.flatnonzero(counts)
    new = np.ones(len(held), bool)
    before, after = held[:-1], held[1:]
    new[1:] = (at[after] != at[before] + 1) | (counts[after] != counts[before]) | (text_of[at[after]] != text_of[at[before]])
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(held)))
    head, tail = held[first], held[first + sizes - 1]
    return head, sizes, mix(keys[head] * np.uint64(3) + keys[tail] + mix(sizes))


def text_keys(found: Words) -> np.ndarray:
    """A key for every text's sequence of words; equal sequences repeat at the same places and share it."""
    hashes = found.hashes(seed=200)
    within = np.arange(len(hashes)) - np.repeat(found.first[:-1], found.counts)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(within)))])
    return mix(upto[found.first[1:]] - upto[found.first[:-1]])


def span_keys(texts: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Keys of the spans with these numbers in the texts with these keys."""
    return mix(texts + mix(number + 1))


def _write_stretches(docs: DataFrame, repeated: HashArrays, words: int) -> DataFrame:
    """A row for each place of each stretch.

    key: text and number of the stretch in it; first: its first word there; spans: the stretches of
    the text; stretch, edges and their count; second: another hash; next: the stretch that follows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = cut(piece.column("text"))
                keys, at = word_runs(found, words)
                counts = repeated.find(keys)["count"]
                head, sizes, stretch = stretches(keys, at, counts, found.text_of)
                second = windows(found.hashes(seed=100), found.first, words, seed=100)[0]
                text = found.text_of[at[head]]
                follows = np.zeros(len(head), bool)
                follows[:-1] = (at[head[1:]] == at[head[:-1]] + sizes[:-1]) & (text[1:] == text[:-1])
                number = np.arange(len(head)) - np.searchsorted(text, text)
                yield pa.record_batch({
                    "key": pa.array(span_keys(text_keys(found)[text], number).view("i8")),
                    "first": pa.array(at[head] - found.first[text], pa.int64()),
                    "spans": pa.array(np.bincount(text, minlength=len(piece))[text], pa.int64()),
                    "stretch": pa.array(stretch.view("i8")), "edges": pa.array(sizes, pa.int64()),
                    "count": pa.array(counts[head], pa.int64()), "second": pa.array(second[head].view("i8")),
                    "next": pa.array(np.roll(stretch, -1).view("i8"), mask=~follows)})

    folder = new_folder(docs, "repeated-stretches")
    schema = "key long, first long, spans long, stretch long, edges long, count long, second long, next long"
    docs.select("text").mapInArrow(run, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def compact_paths(places: DataFrame) -> DataFrame:
    """stretch, path and count (of its places): stretches that are always next to each other share a path.

    An edge alone whose places all differ in their second hash is no repeat, and left out.
    """
    same = places.groupBy("stretch", "edges", "count", "second").agg(F.count("*").alias("places"))
    known = same.groupBy("stretch", "edges", "count").agg(F.sum("places").alias("places"), F.max("places").alias("equal"))
    real = known.where((F.col("edges") > 1) | (F.col("places") < F.col("count")) | (F.col("equal") > 1))
    steps = places.where("next IS NOT NULL").select("stretch", "next").distinct()
    leaves = steps.groupBy("stretch").agg(F.min("next").alias("next"), F.count("*").alias("n")).where("n = 1")
    enters = steps.groupBy("next").agg(F.min("stretch").alias("stretch"), F.count("*").alias("n")).where("n = 1")
    single = leaves.select("stretch", "next").join(enters.select("stretch", "next"), ["stretch", "next"])
    paths = components(single.select(F.col("stretch").alias("one"), F.col("next").alias("two")))
    return (
        real.groupBy(F.col("stretch").alias("node")).agg(F.max("count").alias("count")).join(paths, "node", "left")
        .select(F.col("node").alias("stretch"), F.coalesce("component", "node").alias("path"), "count")
    )


def covered_spans(places: DataFrame, paths: DataFrame, words: int) -> DataFrame:
    """key, first, length (in words), path and spans of each place; a place on no path has length 0.

    Copies of a text have the same places, which become one row before they are joined.
    A stretch with very many places is joined in parts.
    """
    parts = F.floor(F.col("count") / JOINED_PLACES)
    places = places.groupBy("key").agg(*[F.min(name).alias(name) for name in ("first", "spans", "stretch", "edges", "count")])
    places = places.withColumn("part", F.pmod("key", parts + 1)).drop("count")
    paths = paths.select("stretch", "path", F.explode(F.sequence(F.lit(0).cast("long"), parts)).alias("part"))
    length = F.when(F.col("path").isNull(), 0).otherwise(F.col("edges") + words - 1)
    return places.join(paths, ["stretch", "part"], "left").select(
        "key", "first", length.cast("long").alias("length"), F.coalesce("path", F.lit(0)).alias("path"), "spans")


def drop_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """``docs`` without the words of passages that occur elsewhere too.

    A word goes if it lies in a run of ``words`` words that also starts at any other
    place of any text, the same text included; all places of a passage go. The
    words that stay are joined by one space. Adds n_words (before), n_removed and
    n_passages (different repeated passages in the text). A null text has no words
    and becomes empty. Equal rows repeat each other, whatever their ids.
    """
    repeated = count_keys(docs, lambda piece: word_runs(cut(piece.column("text")), words)[0], 2, "word-runs")
    places = _write_stretches(docs, repeated, words)
    spans = store_rows(covered_spans(places, compact_paths(places), words), shard_bits(docs), "repeated-spans")

    def start():
        return clean

    def clean(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        found = cut(piece.column("text"))
        texts = text_keys(found)
        held = spans.find(span_keys(texts, np.zeros(len(texts), np.int64)))["spans"]
        text = np.repeat(np.arange(len(texts)), held)
        number = np.arange(len(text)) - np.repeat(np.cumsum(held) - held, held)
        span = spans.find(span_keys(texts[text], number))
        real = span["length"] > 0
        text, first, length, path = text[real], span["first"][real], span["length"][real], span["path"][real]
        gone = covered(found.first[text] + first, length, len(found.starts))
        different = np.unique(np.column_stack([text, path]), axis=0)[:, 0]
        return {
            "text": found.joined(~gone).cast(piece.schema.field("text").type),
            "n_words": pa.array(found.counts, pa.int64()),
            "n_removed": pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first]), pa.int64()),
            "n_passages": pa.array(np.bincount(different, minlength=len(piece)), pa.int64()),
        }

    return map_documents(docs, "n_words long, n_removed long, n_passages long", start)
