"""Sorted arrays of 64-bit keys in the cluster's shared folder, memory-mapped by tasks.

Tables keyed by hashes (n-gram counts, line counts) are looked up by every
document. Joining documents with them would shuffle a row for every word, so
they are counted in Spark, written as sorted arrays in shards by the keys' top
bits, and mapped into memory by the tasks that look keys up. The operating
system shares one copy of the mapped pages among all tasks of a machine and can
drop them at any time.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import pieces
from matchday.session import job_dir

# Keys that a task gathers before it sorts and sends them, and bytes of text to a shard.
HELD_KEYS = 3 << 20
SHARD_BYTES = 12 << 20

_mapped: dict[str, np.ndarray] = {}


def new_folder(frame: DataFrame, job: str) -> str:
    """A new folder in the shared checkpoint folder, as a URI."""
    folder = job_dir(frame.sparkSession, job)
    return folder if "://" in folder or folder.startswith("file:") else "file://" + folder


def write_array(uri: str, values: np.ndarray) -> None:
    """Write an array so that a task run twice leaves one whole file."""
    store, path = pafs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data if len(values) else b"")
    store.move(part, path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """Map a written array into memory; from a remote store, by way of an unnamed local file."""
    if uri not in _mapped:
        store, path = pafs.FileSystem.from_uri(uri)
        if not store.get_file_info(path).size:
            _mapped[uri] = np.zeros(0, dtype)
        elif isinstance(store, pafs.LocalFileSystem):
            _mapped[uri] = np.memmap(path, dtype, "r")
        else:
            with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
                while block := source.read(1 << 24):
                    copy.write(block)
                copy.flush()
                _mapped[uri] = np.memmap(copy, dtype, "r")
    return _mapped[uri]


def release_arrays() -> None:
    """Let go of all arrays that earlier jobs mapped in this worker, for tasks that look nothing up."""
    _mapped.clear()
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class HashArrays:
    """Sorted keys and their values, in 2**bits shards by the keys' top bits.

    Unsigned values take as many bytes as the largest of their shard needs; the
    sizes of the files tell how many.
    """

    folder: str
    bits: int
    values: dict[str, str]  # dtype of each value array

    def write(self, shard: int, keys: np.ndarray, **values: np.ndarray) -> None:
        write_array(f"{self.folder}/{shard}.keys", keys.astype("u8"))
        for name, dtype in self.values.items():
            if dtype.startswith("u") and len(keys):
                dtype = np.min_scalar_type(values[name].max())
            write_array(f"{self.folder}/{shard}.{name}", values[name].astype(dtype))

    def column(self, shard: int, name: str) -> np.ndarray:
        """One value array of a shard, mapped into memory."""
        held = map_array(f"{self.folder}/{shard}.keys", "u8")
        stored = map_array(f"{self.folder}/{shard}.{name}", "u1")
        return stored.view(f"{self.values[name][0]}{len(stored) // len(held)}") if len(held) else stored

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """The values of each key, 0 where the key is not held.

        Keys are looked up in sorted order, so that each shard is read once, front to back.
        """
        order = np.argsort(keys)
        ordered = keys[order]
        found = {name: np.zeros(len(keys), dtype) for name, dtype in self.values.items()}
        cuts = np.searchsorted(shard_of(ordered, self.bits), np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            asked = ordered[cuts[shard]:cuts[shard + 1]]
            held = map_array(f"{self.folder}/{shard}.keys", "u8")
            if not len(held):
                continue
            at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
            hit = held[at] == asked
            to, at = order[cuts[shard]:cuts[shard + 1]][hit], at[hit]
            for name in self.values:
                found[name][to] = self.column(shard, name)[at]
        return found


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def shard_bits(texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Bits that give shards of a bounded size: their number grows with the texts."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(0, int(total // shard_bytes).bit_length())


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys, and the sums of each value over equal keys."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], *(np.add.reduceat(v[order], starts, dtype=v.dtype) for v in values)


def shard_rows(bits: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """One row for each shard with a part of some sorted keys and of their values, as bytes."""
    cuts = np.searchsorted(shard_of(keys, bits), np.arange((1 << bits) + 1))
    shards = np.flatnonzero(np.diff(cuts))
    columns = [[x[cuts[s]:cuts[s + 1]].tobytes() for s in shards] for x in (keys, *values)]
    names = ["keys", *(f"v{i}" for i in range(len(values)))]
    return pa.record_batch([pa.array(shards, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["shard", *names])


def gather(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    """The arrays that rows of one shard hold as bytes, one after the other."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def count_keys(texts: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], least: int, job: str) -> HashArrays:
    """Count 64-bit keys over all texts; keep those counted ``least`` times or more.

    Equal keys of a task are summed before the shuffle, so a very frequent key
    sends one row entry for each task. Each shard is summed and written on its own.
    """
    bits = shard_bits(texts)
    arrays = HashArrays(new_folder(texts, job), bits, {"count": "u4"})

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys, counts = sum_by_key(keys, np.ones(len(keys), "u4"))
        return shard_rows(bits, keys, counts)

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch):
                held.append(keys_of(piece))
                size += len(held[-1])
                if size >= HELD_KEYS:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(gather(table, "keys", "u8"), gather(table, "v0", "u4"))
        kept = counts >= least
        arrays.write(key[0].as_py(), keys[kept], count=counts[kept])
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32())})

    sent = texts.select("text").mapInArrow(partial, "shard int, keys binary, v0 binary")
    written = {row.shard for row in sent.groupBy("shard").applyInArrow(total, "shard int").collect()}
    write_empty_shards(arrays, written)
    return arrays


def write_empty_shards(arrays: HashArrays, written: set[int]) -> None:
    """Give shards that got no key their empty files."""
    for shard in set(range(1 << arrays.bits)) - written:
        arrays.write(shard, np.zeros(0, "u8"), **{name: np.zeros(0, dtype) for name, dtype in arrays.values.items()})


def store_rows(rows: DataFrame, bits: int, job: str) -> HashArrays:
    """Write rows with distinct long keys in column ``key``, and long values in all others, as sorted arrays."""
    names = [name for name in rows.columns if name != "key"]
    arrays = HashArrays(new_folder(rows, job), bits, dict.fromkeys(names, "i8"))

    def write(key: tuple, table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view("u8")
        order = np.argsort(keys)
        arrays.write(key[0].as_py(), keys[order], **{name: table.column(name).to_numpy()[order] for name in names})
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32())})

    shard = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    written = rows.withColumn("shard", shard).groupBy("shard").applyInArrow(write, "shard int").collect()
    write_empty_shards(arrays, {row.shard for row in written})
    return arrays
