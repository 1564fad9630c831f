"""Packing tokenised documents into sequences of a fixed length.

The packing is planned on a histogram of lengths, not on documents: best-fit
decreasing puts all pieces of one length at once, and bins with the same filling
stay one entry with a count. The plan therefore has at most some 200,000 entries for
sequences of 1,024 tokens, whatever the size of the corpus. Pieces then take the places
planned for their length, each by its rank among the pieces of that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.byte_bpe import Encoder, read_ranks
from matchday.llm.components import settle
from matchday.llm.words import pieces

# Words with a space before them, numbers, symbols, white space and English contractions.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of one length that are ranked together.
RANKED_ROWS = 512

PLAN = "length int, first_rank long, pieces long, copies int, first_sequence long, start int"


def token_pieces(docs: DataFrame, ranks_path: str, end_id: int, size: int = 1024) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit numbers) of every document's tokens.

    ``end_id`` ends each document. Only a document of more than ``size`` tokens is cut:
    all its pieces are full but the first, which takes what is over. A null or empty
    text has the end alone. Special tokens are plain text. Repeated rows and null
    doc_ids are kept as they are, other columns left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        own: list[Encoder] = []

        def encode(text: str) -> np.ndarray:
            try:
                return library.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern search gives up on millions of white space characters in a row
                own[:] = own or [Encoder(ranks.value)]
                return own[0].encode([text])[0]

        for batch in batches:
            for part in pieces(batch):
                texts = [np.append(encode(text or ""), end_id).astype("<u4") for text in part.column("text").to_pylist()]
                totals = np.array([len(ids) for ids in texts], np.int64)
                counts = -(-totals // size)
                row = np.repeat(np.arange(len(texts)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                stop = totals[row] - (counts[row] - 1 - piece) * size
                start = np.where(piece > 0, stop - size, 0)
                ends = np.cumsum(np.append(0, stop - start)) * 4
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(texts))])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start), "length": pa.array(stop - start), "ids": ids.cast(pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_sequences(histogram: dict[int, int], size: int = 1024) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by best-fit decreasing.

    Longer pieces are put first, each into the fullest sequence that still has room.
    An entry (see ``PLAN``) places ``pieces`` pieces of one length, from ``first_rank``
    on, ``copies`` to a sequence, side by side from ``start`` on.
    """
    # By room left: the sequences filled alike so far, as (count, ((length, copies), ...)).
    open_by_room: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = next((r for r in range(length, size) if open_by_room[r]), size)
            count, filling = open_by_room[room].pop() if room < size else (left, ())
            # A sequence takes pieces of this length until it is full; the last one may take fewer.
            copies = min(room // length, left)
            taking = min(count, left // copies)
            if count > taking and room < size:
                open_by_room[room].append((count - taking, filling))
            open_by_room[room - copies * length].append((taking, (*filling, (length, copies))))
            left -= taking * copies
    plan, ranked, sequence = [], defaultdict(int), 0
    for groups in open_by_room.values():
        for count, filling in groups:
            start = 0
            for length, copies in filling:
                plan.append((length, ranked[length], count * copies, copies, sequence, start))
                ranked[length] += count * copies
                start += length * copies
            sequence += count
    return plan


def pack_pieces(pieces_: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces_`` with sequence_id and offset: few sequences of at most ``size`` tokens, each without gaps.

    Reads the column length, from 1 to ``size``; any others stay, but for those named like
    an added one. Every row takes a place of its own, so equal rows are packed each.
    Sequences are numbered from 0.
    """
    added = {"sequence_id", "offset"}
    kept = pieces_.select(*[pieces_[name] for name in pieces_.columns if name.lower() not in added])
    rows = settle(kept.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")))
    length = F.col("row.length").cast("int")
    # At most ``size`` rows come to the driver.
    histogram = {row.length: row["count"] for row in rows.groupBy(length.alias("length")).count().collect()}
    if any(not held or not 0 < held <= size for held in histogram):
        raise ValueError(f"lengths must be from 1 to {size}")
    plan = rows.sparkSession.createDataFrame(plan_sequences(histogram, size), PLAN)

    # The rank of a row is its rank in a small group of its length, after all groups before.
    groups = F.lit([-(-histogram.get(i, 0) // RANKED_ROWS) or 1 for i in range(size + 1)])
    group = F.pmod(F.xxhash64("id"), F.get(groups, length))
    dealt = rows.select("row", "id", length.alias("length"), group.alias("group"))
    sizes = dealt.groupBy("length", "group").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("id")) - 1
    ranked = (
        dealt.withColumn("within", within)
        .join(sizes.select("length", "group", before.alias("before")), ["length", "group"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )
    placed = ranked.join(F.broadcast(plan), "length").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
    at = F.col("rank") - F.col("first_rank")
    return placed.select(
        "row.*",
        (F.col("first_sequence") + F.floor(at / F.col("copies"))).alias("sequence_id"),
        (F.col("start") + at % F.col("copies") * F.col("length")).cast("long").alias("offset"))
