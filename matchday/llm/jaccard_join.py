"""Near-duplicate texts: an exact join on the overlap of their word n-grams.

All n-grams get one global order, rarest first. Two sets can only be similar
enough if they share one of their own rarest n-grams, which gives candidate
pairs. The order is cut into fragments; each fragment counts the n-grams a
pair shares in it on its own, and the sum over fragments decides.

Only the groups that links form are asked for, so pairs within a group need not
all be looked at. Equal sets are taken as one. Texts with a rare n-gram in common
are first compared with a few leaders among them; after that, only pairs that are
still in different groups remain, and all of these are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import components, settle
from matchday.llm.frames import map_documents
from matchday.llm.hash_arrays import (
    HashArrays, count_keys, map_array, new_folder, shard_bits, store_rows, write_array, write_empty_shards)
from matchday.llm.words import cut, mix, pieces, windows

# Fragments of the global order begin at these numbers of documents with an n-gram.
FRAGMENTS = (2, 3, 5, 17)
# Leaders each text is compared with in a turn, and turns before the pairs that are left.
LEADERS, LEADER_TURNS = 2, 2


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as text numbers in order and hashes.

    A text with fewer words than ``size`` has all of them as its only n-gram.
    """
    found = cut(texts)
    words, text_of = found.hashes(lower=True), found.text_of
    keys, at = windows(words, found.first, size)
    parts = [(text_of[at], keys)]
    for fewer in range(1, size):
        keys, at = windows(words, found.first, fewer, seed=fewer)
        whole = found.counts[text_of[at]] == fewer
        parts.append((text_of[at][whole], keys[whole]))
    text, keys = (np.concatenate(column) for column in zip(*parts))
    _, once = np.unique(mix(keys + mix(text)), return_index=True)
    once = once[np.argsort(text[once], kind="stable")]
    return text[once], keys[once]


def _sets(docs: DataFrame, size: int, percent: int, held: HashArrays) -> DataFrame:
    """A row for each document: its set's size and, if another text can be similar to it, the set's shared part.

    digest is the same for equal sets, keys has the n-grams that other texts hold
    too in the global order, and ends says where each fragment ends in it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                text, keys = ngram_sets(piece.column("text"), size)
                sizes = np.bincount(text, minlength=len(piece))
                shares = held.find(keys)["count"]
                shared = np.bincount(text, shares > 0, len(piece))
                near = (sizes > 0) & (100 * shared >= percent * sizes)
                at = np.flatnonzero(near[text])
                text, keys, shares = text[at], keys[at], shares[at]
                first = np.searchsorted(text, np.arange(len(piece) + 1))
                digests = [np.diff(np.concatenate([[0], np.cumsum(mix(keys + np.uint64(i)), dtype="u8")]).astype("u8")[first])
                           for i in (1, 2)]
                order = np.lexsort((keys, shares, text))
                keys, shares = keys[order], shares[order]
                common = (shares > 0).astype(np.int64)
                unique = np.diff(np.concatenate([[0], np.cumsum(1 - common)])[first])
                begin, own, ends = first[:-1] + unique, [], []
                for i in range(len(piece)):
                    part = slice(begin[i], first[i + 1])
                    own.append(keys[part].tobytes() if near[i] else None)
                    ends.append(np.searchsorted(shares[part], [*FRAGMENTS[1:], np.iinfo("u4").max]).tolist() if near[i] else None)
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array([a.tobytes() + b.tobytes() if n else None for a, b, n in zip(*digests, near)], pa.binary()),
                    "keys": pa.array(own, pa.binary()), "ends": pa.array(ends, pa.list_(pa.int32()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, digest binary, keys binary, ends array<int>")


def _write_sets(sets: DataFrame, bits: int) -> HashArrays:
    """Put every set into files of the shared folder, one for each fragment and shard of rows."""
    index = HashArrays(new_folder(sets, "ngram-sets"), bits, {f"end{i}": "u8" for i in range(len(FRAGMENTS))})

    def write(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        rows = mix(table.column("row").to_numpy())
        order = np.argsort(rows)
        keys = [np.frombuffer(k, "u8") for k in table.column("keys").to_pylist()]
        ends = np.array(table.column("ends").to_pylist())
        ends = np.column_stack([np.zeros(len(ends), np.int64), ends])
        upto = {}
        for i in range(len(FRAGMENTS)):
            parts = [np.sort(keys[row][ends[row, i]:ends[row, i + 1]]) for row in order]
            write_array(f"{index.folder}/{shard}.fragment{i}", np.concatenate(parts))
            upto[f"end{i}"] = np.cumsum([len(p) for p in parts])
        index.write(shard, rows[order], **upto)
        return pa.table({"shard": pa.array([shard], pa.int32())})

    written = sets.select("row", "keys", "ends", "shard").groupBy("shard").applyInArrow(write, "shard int").collect()
    write_empty_shards(index, {row.shard for row in written})
    return index


def _segment(index: HashArrays, row: int, fragment: int) -> np.ndarray:
    """The n-grams of one set in one fragment."""
    key = mix(np.array([row]))[0]
    shard = int(key >> np.uint64(64 - index.bits)) if index.bits else 0
    at = int(np.searchsorted(map_array(f"{index.folder}/{shard}.keys", "u8"), key))
    ends = index.column(shard, f"end{fragment}")
    return map_array(f"{index.folder}/{shard}.fragment{fragment}", "u8")[int(ends[at - 1]) if at else 0:int(ends[at])]


def _linked(pairs: DataFrame, index: HashArrays, percent: int) -> DataFrame:
    """The pairs (one, two and their sets' sizes) that overlap enough: partial counts by fragment, summed by pair."""
    def overlap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, fragment = (batch.column(name).to_pylist() for name in ("one", "two", "fragment"))
            common, last, held = [], None, None
            for a, b, f in zip(one, two, fragment):
                if (a, f) != last:
                    last, held = (a, f), _segment(index, a, f)
                other = _segment(index, b, f)
                common.append(len(np.intersect1d(held, other, assume_unique=True)) if len(held) and len(other) else 0)
            yield pa.record_batch([*batch.columns, pa.array(common, pa.int64())], [*batch.schema.names, "common"])

    fragments = F.explode(F.sequence(F.lit(0), F.lit(len(FRAGMENTS) - 1))).alias("fragment")
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (
        pairs.repartition(tasks, "one").select("one", "two", "size_one", "size_two", fragments).sortWithinPartitions("one", "fragment")
        .mapInArrow(overlap, "one long, two long, size_one long, size_two long, fragment int, common long")
        .groupBy("one", "two", "size_one", "size_two").agg(F.sum("common").alias("common"))
    )
    union = F.col("size_one") + F.col("size_two") - F.col("common")
    return counted.where(100 * F.col("common") >= percent * union).select("one", "two")


def _lengths_fit(one: Column, two: Column, percent: int) -> Column:
    return (100 * F.least(one, two)) >= (percent * F.greatest(one, two))


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A document's set is its distinct runs of ``size`` words, A-Z in lower case; a
    shorter text is one run, and one without words (or null) has none and no links.
    Two documents link if their sets' intersection is at least ``percent`` % of
    their union. component_id is the smallest doc_id that links lead to, its own
    included. Rows that share a doc_id are documents of their own; a null doc_id
    never names a group of which another id is known.
    """
    counts = count_keys(docs, lambda piece: ngram_sets(piece.column("text"), size)[1], 2, "ngram-counts")
    folder = new_folder(docs, "ngram-rows")
    _sets(docs, size, percent, counts).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)

    bits = max(0, shard_bits(docs) - 2)
    classes = settle(rows.where("digest IS NOT NULL").groupBy("digest", "n_shingles").agg(F.min("row").alias("first")))
    sets = rows.join(classes.select(F.col("first").alias("row")), "row")
    index = _write_sets(_with_shard(sets, bits), bits)

    links = _links(sets, index, percent)
    groups = components(links)
    members = (
        rows.select("doc_id", "n_shingles", "digest", "row").join(classes, ["digest", "n_shingles"], "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "row").alias("group"))
    )
    names = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "group").select("doc_id", "n_shingles", "component_id")


def _with_shard(sets: DataFrame, bits: int) -> DataFrame:
    """Add the shard of each row, as ``shard_of`` has it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mix(batch.column("row").to_numpy())
            shards = (keys >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(keys), np.int32)
            yield pa.record_batch([*batch.columns, pa.array(shards)], [*batch.schema.names, "shard"])

    return sets.select("row", "keys", "ends").mapInArrow(run, "row long, keys binary, ends array<int>, shard int")


def _links(sets: DataFrame, index: HashArrays, percent: int) -> DataFrame:
    """Links that join all sets which any chain of similar sets joins."""
    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, count, own in zip(*(batch.column(name).to_pylist() for name in ("row", "n_shingles", "keys"))):
                unique = count - len(own) // 8
                first = np.frombuffer(own, "i8")[:count - -(-percent * count // 100) + 1 - unique]
                own_only = np.full(len(first), unique)
                out.append((np.full(len(first), row), np.full(len(first), count), own_only, unique + np.arange(len(first)), first))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["row", "size", "unique", "place", "key"])

    rare = sets.select("row", "n_shingles", "keys").mapInArrow(prefixes, "row long, size long, unique long, place long, key long")
    rare = settle(rare)

    placed = rare.withColumn("component", F.col("row"))
    links = None
    for turn in range(LEADER_TURNS):
        found = settle(_linked(_pairs(_led(placed, turn, percent), percent), index, percent))
        links = found if links is None else links.union(found)
        groups = components(links).withColumnRenamed("node", "row")
        placed = rare.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row"))
        split = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
        placed = settle(placed.join(split.select("key"), "key"))

    # Pairs still apart that share a rare n-gram early enough for the overlap to be reached.
    other = placed.select("key", *[F.col(c).alias(f"other_{c}") for c in ("row", "size", "place", "component")])
    left = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    needed = F.ceil(percent * (F.col("size") + F.col("other_size")) / (100 + percent))
    apart = placed.join(other, "key").where((F.col("component") < F.col("other_component")) & (left >= needed))
    rest = _pairs(apart.select("row", "size", F.col("other_row").alias("other"), "other_size"), percent)
    return links.union(_linked(rest, index, percent))


def _led(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each text with a few leaders among those of similar length that share a rare n-gram with it.

    The first are those with the fewest n-grams of their own, then by hash: where a
    crowd of texts are variants of one, this is the one most like all others.
    Only leaders from another component than the text's own count.
    """
    band = F.floor(F.log("size") / -np.log(percent / 100)).alias("band")
    names = [f"leader{i}" for i in range(LEADERS)]
    first = [F.min(F.struct("unique", F.xxhash64(F.lit(turn * LEADERS + i), "row").alias("hash"), "row", "size", "component")).alias(name)
             for i, name in enumerate(names)]
    members = placed.select("key", "row", "size", "unique", "component", band)
    crowds = members.groupBy("key", "band").agg(*first, F.count("*").alias("n")).where("n > 1").drop("n")
    met = members.join(crowds, ["key", "band"]).groupBy("row", "size").agg(*[
        F.min(F.when(F.col(f"{name}.component") != F.col("component"), F.col(name))).alias(name) for name in names])
    return met.select("row", "size", F.explode(F.array_compact(F.array(*names))).alias("leader")).select(
        "row", "size", F.col("leader.row").alias("other"), F.col("leader.size").alias("other_size"))


def _pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of different rows whose sizes allow a link, the smaller row first."""
    swap = F.col("row") > F.col("other")
    pairs = pairs.where((F.col("row") != F.col("other")) & _lengths_fit(F.col("size"), F.col("other_size"), percent))
    return pairs.select(
        F.least("row", "other").alias("one"), F.greatest("row", "other").alias("two"),
        F.when(swap, F.col("other_size")).otherwise(F.col("size")).alias("size_one"),
        F.when(swap, F.col("size")).otherwise(F.col("other_size")).alias("size_two")).distinct()


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates.

    Of rows that share that doc_id, those with equal texts become one. A row
    without a doc_id can't be told from others and stays.
    """
    groups = settle(near_duplicates(docs, size, percent))
    copies = groups.where("doc_id != component_id").select(F.xxhash64("doc_id").alias("key")).distinct()
    copies = store_rows(copies.withColumn("copy", F.lit(1).cast("long")), shard_bits(docs, 1 << 30), "near-copies")

    def start():
        return lambda piece: {"near_copy": pa.array(copies.find(piece.column("near_copy_key").to_numpy().view("u8"))["copy"])}

    # Looked up rather than joined, so that no text is shuffled.
    keyed = docs.withColumn("near_copy_key", F.xxhash64("doc_id"))
    kept = map_documents(keyed, "near_copy long", start).where("near_copy = 0").select(docs.columns)
    repeated = settle(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
