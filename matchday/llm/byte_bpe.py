"""Byte-level BPE: texts to token ids and back.

Texts are cut into slices (words, numbers, symbols, white space, English
contractions) by a finite automaton that runs over whole batches at once: each
character stands for a function from state to state, functions compose
associatively, and so a prefix scan gives the state at every character. Each
distinct slice is then merged by pair ranks once per task and cached.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from matchday.llm.hash_arrays import release_arrays
from matchday.llm.words import pieces, slices

# Memory that a task's cache of slices may take before it starts anew, and what a slice takes besides its text.
CACHED_BYTES = 128 << 20
SLICE_BYTES = 250
# Text encoded in one go; its characters take some 60 times as much on the way.
ENCODED_BYTES = 1 << 20
# Tokens decoded in one go.
DECODED_TOKENS = 1 << 20

# What a character is to the automaton. An apostrophe counts apart when the
# letters after it make 's 't 'm 'd or 're 've 'll. White space is told by what follows it.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, LAST_SPACE, LAST_BLANK, END = range(9)
# States: inside letters, numbers, others or white space; after a space that
# belongs to the next slice; after a finished slice; one or two letters before
# the end of a contraction.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, JOINED, DONE, ONE_LEFT, TWO_LEFT = range(8)

# For each character: states it continues a slice from, with the next state; any other state starts a slice.
_CONTINUES = {
    LETTER: {IN_LETTERS: IN_LETTERS, JOINED: IN_LETTERS, ONE_LEFT: DONE, TWO_LEFT: ONE_LEFT},
    NUMBER: {IN_NUMBERS: IN_NUMBERS, JOINED: IN_NUMBERS},
    OTHER: {IN_OTHERS: IN_OTHERS, JOINED: IN_OTHERS},
    SHORT: {IN_OTHERS: IN_OTHERS, JOINED: IN_OTHERS},
    LONG: {IN_OTHERS: IN_OTHERS, JOINED: IN_OTHERS},
    BLANK: {IN_BLANKS: IN_BLANKS},
    LAST_SPACE: {}, LAST_BLANK: {}, END: {},
}
_STARTS = [IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT, IN_BLANKS, JOINED, DONE, DONE]


def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that strings of characters stand for, and how they compose.

    Returns the function of each character, the composition table, each
    function's next state by state, and whether a character starts a slice by state.
    """
    single = [tuple(_CONTINUES[c].get(s, _STARTS[c]) for s in range(8)) for c in range(9)]
    number = {tuple(range(8)): 0}
    todo = list(number)
    for function in todo:
        for step in single:
            after = tuple(step[s] for s in function)
            if after not in number:
                number[after] = len(number)
                todo.append(after)
    functions = np.array(list(number), np.uint16)
    compose = np.array([[number[tuple(g[f])] for g in functions] for f in functions], np.uint16)
    starts = np.array([[s not in _CONTINUES[c] for s in range(8)] for c in range(9)])
    return np.array([number[f] for f in single], np.uint16), compose, functions, starts


_FUNCTION_OF, _COMPOSE, _STATES, _BEGINS = _transitions()


def _scan(functions: np.ndarray, width: int = 256) -> np.ndarray:
    """For each character, the composition of all functions up to it."""
    if len(functions) <= 1:
        return functions
    grid = np.zeros(-(-len(functions) // width) * width, np.uint16)
    grid[:len(functions)] = functions
    grid = grid.reshape(-1, width).T.copy()
    for i in range(1, width):
        grid[i] = _COMPOSE[grid[i - 1], grid[i]]
    if grid.shape[1] > 1:
        before = np.concatenate([[0], _scan(grid[-1], width)[:-1]])
        grid = _COMPOSE[before, grid]
    return grid.T.reshape(-1)[:len(functions)]


def _character_classes() -> np.ndarray:
    """LETTER, NUMBER, BLANK or OTHER for every code point, by the tokenizer library's own Unicode version."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        matches = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matches.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


class _Slices(dict):
    """Number of each slice in the pool of token ids; new slices are merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.ids, self.ends, self.bytes = ranks, array("i"), array("q", [0]), 0

    def __missing__(self, text: str) -> int:
        self.ids.extend(merge_pairs(text.encode("utf-8", "replace"), self.ranks))
        self.ends.append(len(self.ids))
        self.bytes += SLICE_BYTES + 8 * len(text)
        self[text] = number = len(self.ends) - 2
        return number


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring parts, lowest rank first and leftmost among equals, until none can be."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of the two parts has been merged with another since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (rank := ranks.get(piece[start:end[stop]])) is not None:
                heappush(pairs, (rank, start, end[stop]))
        if (left := before[start]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heappush(pairs, (rank, left, stop))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:end[start]]])
        start = end[start]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 of a token's bytes and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.slices, self.kinds = ranks, _Slices(ranks), _character_classes()
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def cut(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The texts in one string, the start and end of each slice in it, and each text's first slice."""
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds = self.kinds[codes]
        blank = kinds == BLANK
        follows = np.append(~blank[1:], False)  # the line feed after each text counts as white space
        kinds[blank & follows] = LAST_BLANK
        kinds[(codes == ord(" ")) & follows] = LAST_SPACE
        for at in np.flatnonzero(codes == ord("'")):
            if joined[at + 1] in "stmd":
                kinds[at] = SHORT
            elif joined[at + 1:at + 3] in ("re", "ve", "ll"):
                kinds[at] = LONG
        kinds[ends] = END
        states = _STATES[_scan(_FUNCTION_OF[kinds]), DONE]
        starts = np.flatnonzero(_BEGINS[kinds, np.concatenate([[DONE], states[:-1]])])
        stops = np.append(starts[1:], len(codes))
        real = kinds[starts] != END
        starts, stops = starts[real], stops[real]
        return joined, starts, stops, np.searchsorted(starts, np.concatenate([[0], ends]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each text's ids end, and where each token starts in its text's UTF-8 bytes."""
        if self.slices.bytes > CACHED_BYTES:
            self.slices = _Slices(self.ranks)
        joined, starts, stops, first = self.cut(texts)
        slices = self.slices
        number = np.array([slices[joined[a:b]] for a, b in zip(starts.tolist(), stops.tolist())], np.int64)
        pool, ends = np.frombuffer(slices.ids, np.int32), np.frombuffer(slices.ends, np.int64)
        counts = ends[number + 1] - ends[number]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.arange(upto[-1]) + np.repeat(ends[number] - upto[:-1], counts)]
        text_ends = upto[first]
        offsets = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        offsets = offsets[:-1] - np.repeat(offsets[text_ends[:-1]], np.diff(text_ends))
        return ids, text_ends, offsets


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens, ids and offsets (first byte of each token in the UTF-8 text) of every text.

    A null or empty text has no tokens. Repeated rows and null doc_ids are kept
    as they are; other columns are left out. Special tokens are plain text here.
    The rank file must be readable on the driver, which sends it to the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_arrays()
        encoder = Encoder(ranks.value)
        for batch in batches:
            for piece in pieces(batch, most=ENCODED_BYTES):
                texts = [text or "" for text in piece.column("text").to_pylist()]
                ids, ends, offsets = encoder.encode(texts)
                ends = pa.array(ends, pa.int32())
                yield pa.record_batch({
                    "doc_id": piece.column("doc_id"),
                    "n_tokens": pa.array(np.diff(ends), pa.int64()),
                    "ids": pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())),
                    "offsets": pa.ListArray.from_arrays(ends, pa.array(offsets, pa.int32())),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids array<int>, offsets array<int>")


class Decoder:
    def __init__(self, ranks: dict[bytes, int]):
        tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.lengths = np.zeros(max(tokens) + 1, np.int64)
        self.lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(tokens.values()), np.uint8)

    def decode(self, ids: pa.ListArray, offsets: pa.ListArray) -> pa.Array:
        """The bytes of each text: every token's bytes, which must begin at the token's offset."""
        first = np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths()))])
        ids, offsets = ids.flatten().to_numpy(), offsets.flatten().to_numpy()
        lengths = self.lengths[ids]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        if not np.array_equal(offsets + np.repeat(upto[first[:-1]], np.diff(first)), upto[:-1]):
            raise ValueError("ids and offsets don't belong together")
        text = self.pool[np.arange(upto[-1]) + np.repeat(self.starts[ids] - upto[:-1], lengths)]
        ends = pa.py_buffer(upto[first].astype(np.int64))
        return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, ends, pa.py_buffer(text)]).cast(pa.binary())


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode`` with the bytes of each text, as decoded, in place of offsets."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks.value)
        for batch in batches:
            for start, length in slices(batch.column("n_tokens").to_numpy(), DECODED_TOKENS):
                part = batch.slice(start, length)
                decoded = decoder.decode(part.column("ids"), part.column("offsets"))
                yield pa.record_batch([*part.columns[:3], decoded], [*part.schema.names[:3], "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_tokens", "ids", "offsets").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, ids array<int>, decoded binary")
