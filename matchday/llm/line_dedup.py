"""Removal of lines that many documents share, all but one copy of each.

Shared lines are found with one aggregate over line hashes. They are then put
into a minimal perfect hash: a function that gives each of n keys its own slot
from 0 to n-1 in a few bits a key, next to arrays that hold each slot's
fingerprint, number of documents and last document. Documents look their lines
up in these arrays; no line is ever joined with its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.frames import map_documents
from matchday.llm.hash_arrays import map_array, new_folder, shard_bits, shard_of, write_array
from matchday.llm.words import mix, pieces

BLANKS = " \t\n\v\f\r"
# Text for each shard of the hash: its shared lines take well under a hundredth of it.
SHARD_BYTES = 1 << 30
# Stands for a null doc_id, below every other.
NO_ID = -(1 << 63)

_ARRAYS = {"sizes": "u8", "bits": "u8", "ranks": "u8", "prints": "u8", "documents": "u8", "last": "i8"}


def line_keys(text: str, min_chars: int) -> tuple[list[str], list[int], list[bytes]]:
    """The lines of a text, and which of them count with a 128-bit hash of each.

    Outer white space and the case of A-Z make no difference to the hash.
    """
    lines, at, keys = text.split("\n"), [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars and len(bare := line.strip(BLANKS)) >= min_chars:
            at.append(i)
            keys.append(xxhash.xxh3_128_digest(bare.encode("utf-8", "replace").lower()))
    return lines, at, keys


def _slot(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)


def build_perfect_hash(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits that give distinct keys distinct slots, level by level.

    On each level, keys alone in their place set its bit; the others go on to
    the next level. A key's slot is the number of bits set before its own.
    """
    sizes, levels = [], []
    while len(high):
        size = -(-len(high) * 2 // 64) * 64
        place = _slot(high, low, len(sizes), size).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("u8"))
        sizes.append(size)
        high, low = high[~alone[place]], low[~alone[place]]
    bits = np.concatenate([np.zeros(0, "u8"), *levels])
    ranks = np.cumsum(np.bitwise_count(bits), dtype="u8") - np.bitwise_count(bits)
    return np.array(sizes, "u8"), bits, ranks


def perfect_slots(high: np.ndarray, low: np.ndarray, sizes: np.ndarray, bits: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 where no level has a bit for it. Keys never put in may get any slot."""
    slots, left, base = np.full(len(high), -1), np.arange(len(high)), 0
    for level, size in enumerate(sizes.tolist()):
        place = _slot(high[left], low[left], level, size) + np.uint64(base)
        word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        held = bits[word]
        hit = (held >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[left[hit]] = (ranks[word] + below)[hit]
        left, base = left[~hit], base + size
    return slots


@dataclass(frozen=True)
class SharedLines:
    """Lines in enough documents: how many hold each, and the largest doc_id among them."""

    folder: str
    bits: int

    def write(self, shard: int, high: np.ndarray, low: np.ndarray, documents: np.ndarray, last: np.ndarray) -> None:
        sizes, bits, ranks = build_perfect_hash(high, low)
        order = np.argsort(perfect_slots(high, low, sizes, bits, ranks))
        arrays = dict(sizes=sizes, bits=bits, ranks=ranks, prints=low[order], documents=documents[order], last=last[order])
        for name, values in arrays.items():
            write_array(f"{self.folder}/{shard}.{name}", values.astype(_ARRAYS[name]))

    def find(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line, the number of documents with it (0: too few) and the largest doc_id."""
        documents, last = np.zeros(len(high), "u8"), np.zeros(len(high), "i8")
        shards = shard_of(high, self.bits)
        for shard in np.unique(shards):
            sizes, bits, ranks, prints, counts, ids = (
                map_array(f"{self.folder}/{shard}.{name}", dtype) for name, dtype in _ARRAYS.items())
            asked = np.flatnonzero(shards == shard)
            slots = perfect_slots(high[asked], low[asked], sizes, bits, ranks)
            asked, slots = asked[slots >= 0], slots[slots >= 0]
            same = prints[slots] == low[asked]
            documents[asked[same]], last[asked[same]] = counts[slots[same]], ids[slots[same]]
        return documents, last


def shared_lines(docs: DataFrame, min_chars: int, min_documents: int) -> SharedLines:
    """Find and index the lines of at least ``min_chars`` characters in at least ``min_documents`` documents."""
    index = SharedLines(new_folder(docs, "shared-lines"), shard_bits(docs, SHARD_BYTES))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                keys, ids = [], []
                for text, doc_id in zip(piece.column("text").to_pylist(), piece.column("doc_id").to_pylist()):
                    own = set(line_keys(text or "", min_chars)[2])
                    keys += own
                    ids += [doc_id] * len(own)
                high, low = np.frombuffer(b"".join(keys), "i8").reshape(-1, 2).T
                yield pa.record_batch([pa.array(high), pa.array(low), pa.array(ids, pa.int64())], ["high", "low", "doc_id"])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        high, low, documents, last = (table.column(c).to_numpy() for c in ("high", "low", "documents", "last"))
        index.write(key[0].as_py(), high.view("u8"), low.view("u8"), documents, last)
        return table.select(["shard"]).slice(0, 1)

    shard = F.shiftrightunsigned("high", 64 - index.bits).cast("int") if index.bits else F.lit(0)
    found = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .mapInArrow(hashed, "high long, low long, doc_id long")
        .groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        .where(F.col("documents") >= min_documents)
        .withColumn("shard", shard)
    )
    written = {row.shard for row in found.groupBy("shard").applyInArrow(build, "shard int").collect()}
    none = np.zeros(0, "u8")
    for empty in set(range(1 << index.bits)) - written:
        index.write(empty, none, none, none, none)
    return index


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``docs`` without the lines that many documents share, and n_lines (before) and n_dropped.

    A line found in ``min_documents`` rows or more stays only in the largest
    doc_id that holds it, there with all its repeats. Lines of fewer than
    ``min_chars`` characters, without outer white space, always stay. A null text
    stays null and counts as one empty line, as an empty text does. Rows that
    share a doc_id count as documents of their own, and all keep the line if that
    doc_id is the largest; a null doc_id is below all others.
    """
    index = shared_lines(docs, min_chars, min_documents)

    def start():
        return clean

    def clean(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = piece.column("text").to_pylist()
        cut = [line_keys(text or "", min_chars) for text in texts]
        high, low = np.frombuffer(b"".join(k for _, _, keys in cut for k in keys), "u8").reshape(-1, 2).T
        documents, last = index.find(high, low)
        ids = np.array([NO_ID if i is None else i for i in piece.column("doc_id").to_pylist()], "i8")
        goes = (documents > 0) & (last != np.repeat(ids, [len(at) for _, at, _ in cut]))
        kept, dropped, done = [], [], 0
        for text, (lines, at, _) in zip(texts, cut):
            gone = {i for i, out in zip(at, goes[done:done + len(at)].tolist()) if out}
            done += len(at)
            dropped.append(len(gone))
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
        return {
            "text": pa.array(kept, piece.schema.field("text").type),
            "n_lines": pa.array([len(lines) for lines, _, _ in cut], pa.int64()),
            "n_dropped": pa.array(dropped, pa.int64()),
        }

    return map_documents(docs, "n_lines bigint, n_dropped bigint", start)
