"""Phrases whose words occur together far more often than chance would have it.

All phrases are counted in a tree of the texts' suffixes, cut off after as many words
as a phrase may have, and built in independent parts. The suffixes are parted by their
first words: a beginning with more suffixes than a task should hold is extended by the
next word, and whole beginnings are grouped up to the memory of one task. Each group
sorts its suffixes, which makes every phrase a run of neighbours, and reads the
phrase's count from the total of their leaves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.components import settle
from matchday.llm.hash_arrays import HELD_KEYS, sum_by_key
from matchday.llm.words import cut, mix, pieces, translated, windows

# Suffixes that one task sorts at a time.
GROUP_ROWS = 400_000
# The set of frequent word pairs takes 2**28 bits, 32 MB, whatever the size of the corpus.
PAIR_BITS = 28
BITMAP_BYTES = 4096  # of each row of a bitmap that Spark builds

# Marks that end a phrase become line feeds; words lie between spaces and tabs.
_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


class PhraseWords:
    """The words of some texts in lower case, each with a hash, and whether the next one belongs to the same phrase."""

    def __init__(self, texts: pa.Array):
        found = cut(translated(texts, _BREAKS))
        self.text_of, self.hashes = found.text_of, found.hashes(lower=True)
        breaks = np.concatenate([[0], np.cumsum(found.data == 0x0A)])
        self.goes_on = np.zeros(len(found.starts), bool)
        self.goes_on[:-1] = (
            (self.text_of[1:] == self.text_of[:-1]) & (breaks[found.starts[1:]] == breaks[found.ends[:-1]]))
        lengths = found.ends - found.starts
        self.ends = np.cumsum(np.append(0, lengths))
        data = found.data[np.arange(self.ends[-1]) + np.repeat(found.starts - self.ends[:-1], lengths)]
        self.data = data + 32 * ((data >= ord("A")) & (data <= ord("Z"))).astype(np.uint8)

    def strings(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.large_string(), len(self.hashes), [None, pa.py_buffer(self.ends), pa.py_buffer(self.data)])

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each pair of neighbouring words of a phrase, and the index of its first word."""
        keys, at = windows(self.hashes, np.array([0, len(self.hashes)]), 2)
        return keys[self.goes_on[at]], at[self.goes_on[at]]

    def reach(self, frequent: np.ndarray, most: int) -> np.ndarray:
        """How many words from each one on may be a frequent phrase: at least 1, at most ``most``."""
        keys, at = self.pairs()
        bit = (keys >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        joined = np.zeros(len(self.hashes) + most, bool)
        joined[at] = frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        reached, on = np.ones(len(self.hashes), np.int64), np.ones(len(self.hashes), bool)
        for step in range(most - 1):
            on &= joined[step:step + len(on)]
            reached += on
        return reached


def frequent_pairs(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each of 2**PAIR_BITS ranges of hashes: whether a pair of words in it occurs ``min_count`` times.

    It spares most suffixes the way to the tree. Rare pairs that share a range with a
    frequent one pass too, which costs time but changes no count.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for piece in (piece for batch in batches for piece in pieces(batch)):
            held.append(PhraseWords(piece.column("text")).pairs()[0])
            if sum(map(len, held)) >= HELD_KEYS:
                yield summed(held)
                held = []
        if held:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys, counts = sum_by_key(keys, np.ones(len(keys), np.int64))
        return pa.record_batch({"pair": pa.array(keys.view("i8")), "n": pa.array(counts)})

    pairs = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("pair", 64 - PAIR_BITS) + 1
    bitmap = pairs.where(F.col("n") >= min_count).groupBy((F.bitmap_bucket_number(place) - 1).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << PAIR_BITS - 3) // BITMAP_BYTES * BITMAP_BYTES, np.uint8).reshape(-1, BITMAP_BYTES)
    for row in bitmap.toLocalIterator():
        out[row.row] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def distinct_suffixes(docs: DataFrame, frequent: np.ndarray, words: list[str]) -> DataFrame:
    """lang, the columns ``words`` and n: every different suffix, cut where no frequent phrase can go on, and its count."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)
    most = len(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in pieces(batch)):
            found = PhraseWords(piece.column("text"))
            reach = found.reach(sent.value, most)
            langs = pc.dictionary_encode(piece.column("lang"))
            keys = mix(langs.indices.to_numpy()[found.text_of].astype(np.uint64) + np.uint64(1 << 40))
            hashes = np.append(found.hashes, np.zeros(most, np.uint64))
            for step in range(most):
                keys += np.where(reach > step, mix(hashes[step:step + len(keys)] + np.uint64(step)), np.uint64(0))
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            strings = found.strings()
            columns = [
                strings.take(pa.array(first + step, mask=reach[first] <= step)).cast(pa.string()) for step in range(most)]
            yield pa.record_batch(
                [piece.column("lang").take(pa.array(found.text_of[first])), *columns, pa.array(counts)],
                ["lang", *words, "n"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    columns = ", ".join(f"{name} string" for name in ("lang", *words))
    partial = docs.select(lang, "text").mapInArrow(run, f"{columns}, n long")
    return partial.groupBy("lang", *words).agg(F.sum("n").alias("n"))


def part_by_beginnings(suffixes: DataFrame, words: list[str], group_rows: int) -> DataFrame:
    """``suffixes`` with part, a group of whole beginnings, and depth, the words of a row's beginning.

    A beginning of more than an eighth of ``group_rows`` suffixes is extended by the next
    word, so that groups, dealt by hash, come out near ``group_rows``.
    """
    parts = -(-suffixes.count() // group_rows) or 1
    depth: Column = F.lit(1)
    within, dealt = suffixes, suffixes
    for size in range(1, len(words)):
        beginning = ["lang", *words[:size]]
        crowded = settle(within.groupBy(*beginning).count().where(F.col("count") > group_rows // 8).drop("count"))
        if crowded.isEmpty():
            break
        within = suffixes.join(crowded, beginning, "left_semi")
        dealt = dealt.join(crowded.withColumn(f"crowded{size}", F.lit(1)), beginning, "left")
        depth = depth + F.coalesce(f"crowded{size}", F.lit(0))
    dealt = dealt.withColumn("depth", depth)
    own = [F.when(F.col("depth") > i, F.col(word)) for i, word in enumerate(words)]
    part = F.pmod(F.xxhash64("lang", *own), F.lit(parts)).alias("part")
    return dealt.select("lang", *words, "n", "depth", part)


def count_phrases(docs: DataFrame, min_count: int, max_words: int, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words that a language has ``min_count`` times, and the words of each language.

    The first frame has lang, phrase, size (in words) and f, the second lang and n.
    """
    words = [f"word{i}" for i in range(max_words)]
    suffixes = settle(distinct_suffixes(docs, frequent_pairs(docs, min_count), words))

    def count(_: tuple, table: pa.Table) -> pa.Table:
        codes = np.array([
            pc.fill_null(pc.dictionary_encode(table.column(name).combine_chunks()).indices, -1).to_numpy()
            for name in ("lang", *words)])
        order = np.lexsort(codes[::-1])
        codes, n = codes[:, order], table.column("n").to_numpy()[order]
        depth = table.column("depth").to_numpy()[order]
        differs = np.ones(len(order), bool)
        differs[1:] = codes[0, 1:] != codes[0, :-1]
        out = []
        for size in range(1, max_words + 1):
            differs[1:] |= codes[size, 1:] != codes[size, :-1]
            first = np.flatnonzero(differs)
            total = np.add.reduceat(n, first)
            # A phrase shorter than its beginning has leaves in other groups too.
            kept = (codes[size, first] >= 0) & ((total >= min_count) | (depth[first] > size))
            held = table.take(pa.array(order[first[kept]]))
            phrase = pc.binary_join_element_wise(*[held.column(word) for word in words[:size]], " ")
            sizes = np.full(len(held), size, np.int32)
            out.append(pa.table({"lang": held.column("lang"), "phrase": phrase, "size": sizes, "f": total[kept]}))
        return pa.concat_tables(out)

    parts = part_by_beginnings(suffixes, words, group_rows)
    counted = parts.groupBy("part").applyInArrow(count, "lang string, phrase string, size int, f long")
    phrases = counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
    return phrases, suffixes.groupBy("lang").agg(F.sum("n").alias("n"))


def mine_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``top`` phrases of 2 to ``max_words`` words in each language.

    Texts are split at ``. , ; : ! ?`` and line ends, and only A-Z put in lower case. A phrase
    occurs ``a`` times, at least ``min_count``. Cut in two, its parts occur ``l`` and ``r``
    times among the ``n`` words of the language; the score is the thousandfold of how much
    more often they meet than by chance, at the cut where that is least (the first one, if
    equal). A phrase that occurs only inside a longer one is left out. Ranks go by score, then
    a, both falling, then the phrase's bytes.

    Documents without a lang are a language of their own, ``und``. A null text has no
    words; repeated rows count each. Counts are exact.
    """
    phrases, totals = count_phrases(docs, min_count, max_words, group_rows)
    phrases = settle(phrases)
    words = F.split("phrase", " ")
    longer = phrases.where("size > 2")
    part = F.explode(F.array(*[F.array_join(F.slice(words, start, F.col("size") - 1), " ") for start in (1, 2)]))
    longer = longer.select("lang", part.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    whole = phrases.where("size > 1").join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < f")

    cuts = whole.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    # Products may need more than 64 bits, quotients don't.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(18))) DIV (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
