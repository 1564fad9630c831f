"""Quality rules: length, and how much of a text repeats itself.

Repeats are found with a suffix array over words: all suffixes of a batch of
texts are sorted by prefix doubling, so equal stretches come to lie next to
each other, and the longest common prefix of neighbours gives every maximal
repeat. Texts never match one another, since a word counts with its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.frames import map_documents
from matchday.llm.line_dedup import BLANKS
from matchday.llm.words import Words, cut, mix

SYMBOLS = "#*$%&|<>"


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of a sequence, and ranks by the first 1, 2, 4, ... words.

    Two suffixes share their first 2**i words just when their i-th ranks are equal.
    """
    size = len(words)
    order = np.argsort(words)
    rank = np.zeros(size, np.int64)
    slots, keys, levels, step = np.arange(size), words[order], [], 0
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        group = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        rank[order[slots]] = slots[group]
        levels.append(rank.astype(np.int32))
        alone = new & np.append(new[1:], True)[:len(keys)]
        slots = slots[~alone]
        if not len(slots):
            return order, levels
        step = step * 2 or 1
        suffixes = order[slots]
        after = np.where(suffixes + step < size, rank[np.minimum(suffixes + step, size - 1)] + 1, 0)
        keys = rank[suffixes] * (size + 1) + after
        by = np.argsort(keys)
        order[slots], keys = suffixes[by], keys[by]


def repeat_lengths(order: np.ndarray, levels: list[np.ndarray], least: int) -> np.ndarray:
    """For each word, the length of the longest repeat that starts there, 0 if under ``least``."""
    size = len(order)
    longest = np.zeros(size, np.int64)
    base = least.bit_length() - 1
    if base >= len(levels):
        return longest
    at = np.flatnonzero(levels[base][order[1:]] == levels[base][order[:-1]])
    one, two = order[at], order[at + 1]
    common = np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = one + common, two + common
        inside = np.maximum(a, b) < size
        a, b = np.minimum(a, size - 1), np.minimum(b, size - 1)
        common += (inside & (levels[level][a] == levels[level][b])).astype(np.int64) << level
    common[common < least] = 0
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, two, common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def measure(found: Words, min_repeat: int) -> dict[str, np.ndarray]:
    """Counts for each text, repeats of three words and of ``min_repeat`` words or more."""
    inside = np.zeros(len(found.data) + 1, np.int8)
    inside[found.starts] = 1
    np.add.at(inside, found.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    symbol = np.isin(found.data, np.frombuffer(SYMBOLS.encode(), np.uint8))
    out = {
        "n_words": found.counts,
        "word_chars": _by_text(inside & (found.data & 0xC0 != 0x80), found.offsets),
        "n_symbols": _by_text(symbol, found.offsets),
    }
    size, text_of = len(found.starts), found.text_of
    order, levels = suffix_order(mix(found.hashes() + mix(text_of)))
    pairs = levels[min(1, len(levels) - 1)]
    # Three words repeat where their first two and their last two do, with the same triple in another place.
    at = np.flatnonzero(np.bincount(pairs, minlength=size)[pairs] > 1) if len(levels) > 1 else np.zeros(0, np.int64)
    at = at[at + 2 < size]
    _, number, times = np.unique(pairs[at] * (size + 1) + levels[0][at + 2].astype(np.int64), return_inverse=True, return_counts=True)
    at = at[times[number] > 1]
    out["n_repeat_words"] = _by_text(covered(at, np.full(len(at), 3), size), found.first)
    lengths = repeat_lengths(order, levels, min_repeat)
    at = np.flatnonzero(lengths)
    out["n_covered_words"] = _by_text(covered(at, lengths[at], size), found.first)
    out["longest_repeat"] = np.zeros(len(found.first) - 1, np.int64)
    np.maximum.at(out["longest_repeat"], text_of[at], lengths[at])
    return out


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_words: float = 0.5,
    min_repeat: int = 10,
    max_covered: float = 0.5,
    max_repeat: float = 0.3,
) -> DataFrame:
    """``docs`` with measures of each whole text, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or more than the fraction
    ``max_repeat_words`` of the words in repeated runs of three. kept: base_failed
    is false, repeats of at least ``min_repeat`` words cover at most the fraction
    ``max_covered`` of the words, and the longest of them has at most the fraction
    ``max_repeat``. A null or empty text has no words and fails. Each row is judged
    on its own, repeated rows and null ids too.
    """
    def start():
        return judge

    def judge(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        out = measure(cut(piece.column("text")), min_repeat)
        out["n_dup_lines"] = np.array([repeated_lines(t or "") for t in piece.column("text").to_pylist()], np.int64)
        words = out["n_words"]
        out["base_failed"] = (words < min_words) | (out["n_repeat_words"] > max_repeat_words * words)
        out["kept"] = ~out["base_failed"] & (out["n_covered_words"] <= max_covered * words) & (
            out["longest_repeat"] <= max_repeat * words)
        return {name: pa.array(values) for name, values in out.items()}

    return map_documents(
        docs,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "n_covered_words bigint, longest_repeat bigint, base_failed boolean, kept boolean",
        start,
    )
