"""Words of whole batches of texts as hash arrays, without a Python step per word.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8 and never part
of another character, so texts are cut as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled in one go; numpy holds some 40 bytes for each of them.
PIECE_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys one to one (the finaliser of SplitMix64)."""
    keys = keys.astype(np.uint64)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> np.uint64(31)
    return keys


def _weights(count: int, seed: int) -> np.ndarray:
    """Odd pseudo-random multipliers, the same in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


@dataclass
class Words:
    """All words of a piece of consecutive texts."""

    data: np.ndarray  # the texts' bytes, one after the other
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 0, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word: a sum of byte codes times weights by position."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        data = self.data[within + np.repeat(self.starts, lengths)]
        codes = _weights(256, seed + 1)[_LOWER[data] if lower else data]
        codes *= _weights(int(lengths.max()), seed + 2)[within]
        return mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's kept words with one space between them."""
        starts, lengths = self.starts[kept], (self.ends - self.starts)[kept]
        first = np.concatenate([[0], np.cumsum(kept)])[self.first]
        room = lengths + 1  # a space after each word but a text's last
        room[first[1:][np.diff(first) > 0] - 1] -= 1
        upto = np.concatenate([[0], np.cumsum(room)])
        within = np.arange(upto[-1]) - np.repeat(upto[:-1], room)
        at = np.repeat(starts, room) + within
        text = np.where(within < np.repeat(lengths, room), self.data[np.minimum(at, len(self.data) - 1)], 0x20).astype(np.uint8)
        offsets = pa.py_buffer(upto[first].astype(np.int64))
        return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, offsets, pa.py_buffer(text)])


def cut(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def translated(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts, null ones empty, with each byte replaced by its entry in ``table``, which must keep bytes above 127."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data])])


def windows(hashes: np.ndarray, first: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i, weight in enumerate(_weights(size, seed + 3)):
        total += hashes[i:len(hashes) - size + 1 + i] * weight
    # The words left in a text from each word on.
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that add up to ``most``, or hold one larger row."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop - start
        start = stop


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that each slice holds about ``most`` bytes of text, or one longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    for start, length in slices(sizes, most):
        yield batch.slice(start, length)
