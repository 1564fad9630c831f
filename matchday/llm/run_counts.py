"""Small files of counts for very many runs of words, looked up by tasks.

A model of texts holds a count for nearly every run of words in them, so it can grow
larger than the texts. Here a run takes about five bytes: four tell it from others
of its bucket, and one stands for its values, as most runs share few different ones. A
run that isn't held is taken for another about twice in a billion lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchday.llm.hash_arrays import map_array, write_array
from matchday.llm.words import mix

# The code of values that stand in a list of their own.
RARE = 255
ROW_SCHEMA = "shard int, size int, runs binary"


def run_keys(*words: np.ndarray, after: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of every run of word numbers; ``after`` has those of the words before them."""
    keys = np.full(len(words[0]), after, np.uint64)
    for word in words:
        keys = mix(keys * np.uint64(3) + word)
    return keys


def leading_bits(*columns: np.ndarray) -> np.ndarray:
    """Keys that sort rows by all columns, as far as 64 bits reach."""
    keys, left = np.zeros(len(columns[0]), np.uint64), 64
    for column in columns:
        left -= int(column.max(initial=0)).bit_length()
        column = column.astype(np.uint64)
        keys |= column << np.uint64(left) if left >= 0 else column >> np.uint64(-left)
        if left <= 0:
            break
    return keys


def summed(keys: np.ndarray, runs: list[np.ndarray], *counts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Runs in the order of their keys, and the sums of their counts.

    Each run comes once if the keys tell all runs apart, and may come again otherwise.
    """
    order = np.argsort(keys)
    runs = [column[order] for column in runs]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in runs:
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    return [column[starts] for column in runs], [np.add.reduceat(c[order], starts, dtype="u8") for c in counts]


def packed_rows(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each of the sorted shards with its part of all columns, compressed.

    Bytes of the same rank stand together, which makes sorted and small numbers short.
    """
    starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
    sizes = np.diff(np.append(starts, len(shards)))
    packed = []
    for start, size in zip(starts, sizes):
        part = np.stack([column[start:start + size] for column in columns]).astype("u8")
        ranks = part.view("u1").reshape(len(columns), size, 8).transpose(0, 2, 1)
        packed.append(pa.compress(np.ascontiguousarray(ranks).reshape(-1), codec="zstd", asbytes=True))
    return pa.record_batch(
        [pa.array(shards[starts].astype("i4")), pa.array(sizes.astype("i4")), pa.array(packed, pa.binary())],
        ["shard", "size", "runs"])


def unpacked(table: pa.Table, columns: int) -> np.ndarray:
    """The columns that all rows of one shard hold, one row's part after the other's."""
    parts = []
    for size, packed in zip(table.column("size").to_pylist(), table.column("runs").to_pylist()):
        ranks = np.frombuffer(pa.decompress(packed, 8 * size * columns, codec="zstd"), "u1").reshape(columns, 8, size)
        parts.append(np.ascontiguousarray(ranks.transpose(0, 2, 1)).reshape(columns, -1).view("u8"))
    return np.concatenate(parts, axis=1)


@dataclass(frozen=True)
class RunCounts:
    """Values of runs by the runs' keys, in numbered shards. A shard without a file holds none."""

    folder: str
    values: tuple[str, ...]

    def write(self, shard: int, keys: np.ndarray, *values: np.ndarray) -> None:
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, rows = keys[order], np.stack(values).astype("u8")[:, order]
        bits = max(0, (len(keys) // 8).bit_length() - 1)
        buckets, marks = _split(keys, bits)
        starts = np.searchsorted(buckets, np.arange((1 << bits) + 1))
        _, example, kind, times = np.unique(run_keys(*rows), return_index=True, return_inverse=True, return_counts=True)
        common = np.argsort(-times, kind="stable")[:RARE]
        code_of = np.full(len(times), RARE, "u1")
        code_of[common] = np.arange(len(common))
        codes = code_of[kind]
        rare = np.flatnonzero(codes == RARE)
        sizes = np.array([len(keys), bits, len(common), len(rare)])
        parts = [(sizes, "u8"), (rows[:, example[common]], "u8"), (rows[:, rare], "u8"),
                 (rare, "u4"), (starts, "u4"), (marks, "u4"), (codes, "u1")]
        write_array(f"{self.folder}/{shard}", np.concatenate(
            [np.ascontiguousarray(part, dtype).reshape(-1).view("u1") for part, dtype in parts]))

    def find(self, shards: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray]:
        """The values of each key in its shard, 0 where it isn't held."""
        order = np.argsort(leading_bits(shards, keys))
        shards, keys = shards[order], keys[order]
        found = np.zeros((len(self.values), len(keys)), "u8")
        cuts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]])) if len(keys) else []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            data = map_array(f"{self.folder}/{shards[start]}", "u1").view(np.ndarray)
            if len(data):
                found[:, start:stop] = _look_up(data, len(self.values), keys[start:stop])
        placed = np.empty_like(found)
        for values, to in zip(found, placed):
            to[order] = values
        return dict(zip(self.values, placed))


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's bucket, from its top bits, and the 32 bits after them."""
    buckets = (keys >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64)
    return buckets, (keys << np.uint64(bits) >> np.uint64(32)).astype("u4")


def _look_up(data: np.ndarray, width: int, keys: np.ndarray) -> np.ndarray:
    """The values that a shard's file holds for each key, 0 for others."""
    held, bits, common, rare = map(int, data[:32].view("u8"))
    parts, start = [], 32
    for size, dtype in ((width * common, "u8"), (width * rare, "u8"), (rare, "u4"), ((1 << bits) + 1, "u4"), (held, "u4"), (held, "u1")):
        stop = start + size * np.dtype(dtype).itemsize
        parts.append(data[start:stop].view(dtype))
        start = stop
    common_values, rare_values, rare_at, starts, marks, codes = parts

    buckets, asked = _split(keys, bits)
    low, end = starts[buckets].astype(np.int64), starts[buckets + 1].astype(np.int64)
    step = 1 << int((end - low).max()).bit_length()
    while step := step // 2:
        ahead = low + step
        low += step * ((ahead <= end) & (marks[np.minimum(ahead, held) - 1] < asked))
    hit = (low < end) & (marks[np.minimum(low, held - 1)] == asked)

    places = low[hit]
    kinds = codes[places]
    special = kinds == RARE
    values = common_values.reshape(width, -1)[:, np.where(special, 0, kinds)]
    values[:, special] = rare_values.reshape(width, -1)[:, np.searchsorted(rare_at, places[special])]
    found = np.zeros((width, len(keys)), "u8")
    found[:, hit] = values
    return found
