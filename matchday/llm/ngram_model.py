"""Scoring of texts by an interpolated modified Kneser-Ney model of three words.

Words are counted and numbered first, frequent ones lowest, so that runs of three take
little room. These are counted in Spark where their middle word is, which makes the
counts of the pairs in them known there too, and stored as small files that scoring
tasks map into memory. A word's probability is its discounted share of what
follows the two words before it; the mass taken off goes to what follows the last of
them, by how many different words stand before each pair, from there to words by how
many different words they follow, and then to words never seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.frames import map_documents
from matchday.llm.hash_arrays import HELD_KEYS, HashArrays, new_folder, shard_bits, shard_of, sum_by_key, write_empty_shards
from matchday.llm.run_counts import ROW_SCHEMA, RunCounts, leading_bits, packed_rows, run_keys, summed, unpacked
from matchday.llm.words import cut, mix, pieces

BEGIN, END = np.uint64(1), np.uint64(2)
# The sum of the counts of what is one word longer than a run and begins with it, and how many
# of these are 1, 2 and more. A pair counts as often as different words stand before it.
CONTEXT = ("leads", "once", "twice", "more")
# Numbers of the rows that carry the counts of counts of triples and of pairs.
TRIPLES, PAIRS = -3, -2


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words and ends of texts, and where each text's begin. A-Z count as lower case."""
    found = cut(texts)
    begins = found.first + np.arange(len(found.first))
    return np.insert(found.hashes(lower=True), found.first[1:], END), begins[:-1]


def narrow(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


@dataclass(frozen=True)
class Runs:
    """The words of texts by number (0: unknown), each with the two before it."""

    before: np.ndarray
    first: np.ndarray
    second: np.ndarray
    different: np.ndarray  # all different numbers, and where the first and second words are among them
    first_at: np.ndarray
    second_at: np.ndarray
    counts: np.ndarray  # of the second words
    parts: np.ndarray  # how many shards the runs around each first word are dealt to
    begins: np.ndarray  # where each text's tokens begin


@dataclass(frozen=True)
class Vocabulary:
    words: HashArrays
    bits: int  # of the shards of runs
    tokens: int  # all training tokens
    distinct: int  # different ones

    def runs(self, texts: pa.Array) -> Runs:
        tokens, begins = tokens_of(texts)
        words, at = np.unique(np.append(tokens, BEGIN), return_inverse=True)
        known = self.words.find(words)
        numbers, counts = known["number"], known["count"]
        second_at = at[:-1]
        first_at = np.roll(second_at, 1)
        first_at[begins] = at[-1]
        first = numbers[first_at]
        before = np.roll(first, 1)
        before[begins] = first[begins]
        # No part of a word's runs is larger than a quarter of a shard.
        parts = 1 + counts // np.uint64(max(1, self.tokens >> (self.bits + 2)))
        return Runs(before, first, numbers[second_at], numbers, first_at, second_at, counts[second_at], parts[first_at], begins)


def shard_beside(word: np.ndarray, parts: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    """The shard of runs with a word; those of a frequent one are dealt out by the word beside it."""
    return ((mix(word) + mix(other) % parts) & np.uint64((1 << bits) - 1)).astype(np.int64)


def context_of(counts: np.ndarray) -> list[np.ndarray]:
    """What runs with these counts add to CONTEXT of what they begin with."""
    return [counts, counts == 1, counts == 2, counts > 2]


def discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = (max(float(n), 0.5) for n in seen)
    share = one / (one + 2 * two)
    off = 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three
    return np.array([0, *(min(max(d, 0.1), n - 0.1) for n, d in enumerate(off, 1))])


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].astype(np.int64)


@dataclass(frozen=True)
class NgramModel:
    vocabulary: Vocabulary
    triples: RunCounts
    contexts: RunCounts  # of pairs seen more than once; any other one leads to a single word
    pairs: RunCounts
    words: RunCounts
    followed: int  # different pairs
    triple_off: np.ndarray
    pair_off: np.ndarray
    word_off: np.ndarray
    unseen: float  # probability of all unseen words together

    @property
    def tokens(self) -> int:
        return self.vocabulary.tokens

    @property
    def distinct(self) -> int:
        return self.vocabulary.distinct

    def score(self, runs: Runs) -> np.ndarray:
        """The probability of each second word after the two before it."""
        bits = self.vocabulary.bits
        known = self.words.find(word_shards(runs.different, self.vocabulary), run_keys(runs.different))
        alone = self.unseen / (self.distinct + 1) + taken(known["follows"], self.word_off) / max(self.followed, 1)
        leads, freed = context(known, self.pair_off)
        pairs = self.pairs.find(
            shard_beside(runs.first, runs.parts, runs.second, bits), run_keys(runs.first, runs.second))["follows"]
        after_one = taken(pairs, self.pair_off) / leads[runs.first_at] + freed[runs.first_at] * alone[runs.second_at]

        shards = shard_beside(runs.first, runs.parts, runs.before, bits)
        keys = run_keys(runs.before, runs.first)
        known = self.contexts.find(shards, keys)
        seen = np.roll(pairs > 0, 1)  # the pair before each word is the last word's
        seen[runs.begins] = self.tokens > 0
        single = seen & (known["leads"] == 0)
        known["leads"][single] = known["once"][single] = 1
        leads, freed = context(known, self.triple_off)
        triples = self.triples.find(shards, run_keys(runs.second, after=keys))["count"]
        return taken(triples, self.triple_off) / leads + freed * after_one


def word_shards(numbers: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    return (mix(numbers) & np.uint64((1 << vocabulary.words.bits) - 1)).astype(np.int64)


def taken(counts: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Counts less their discounts."""
    return np.maximum(counts - off[np.minimum(counts, 3).astype(int)], 0)


def context(known: dict[str, np.ndarray], off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What to divide the counts after some words by, and the share that discounts leave to shorter runs."""
    leads = np.maximum(known["leads"].astype(float), 1)
    freed = sum(off[i] * known[name] for i, name in ((1, "once"), (2, "twice"), (3, "more"))) / leads
    freed[known["leads"] == 0] = 1
    return leads, freed


def count_words(texts: DataFrame, folder: str) -> Vocabulary:
    """Count all words and ends of texts, and number them so that frequent ones have low numbers."""
    bits = shard_bits(texts)
    words = HashArrays(f"{folder}/vocabulary", max(0, bits - 2), {"count": "u8", "number": "u8"})

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(held)
        keys, counts = sum_by_key(keys, np.ones(len(keys), "u8"))
        return packed_rows(shard_of(keys, words.bits), keys, counts)

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch):
                tokens, begins = tokens_of(piece.column("text"))
                held += [tokens, np.full(len(begins), BEGIN)]
                size += len(tokens)
                if size >= HELD_KEYS:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        keys, counts = sum_by_key(*unpacked(table, 2))
        ranks = np.empty(len(keys), "u8")
        ranks[np.argsort(-counts.astype("i8"), kind="stable")] = np.arange(len(keys))
        words.write(shard, keys, count=counts, number=(ranks << np.uint64(words.bits)) + np.uint64(shard + 1))
        real = keys != BEGIN
        return pa.table({"shard": pa.array([shard], pa.int32()), "tokens": [int(counts[real].sum())], "distinct": [int(real.sum())]})

    rows = (
        texts.select("text").mapInArrow(partial, ROW_SCHEMA)
        .groupBy("shard").applyInArrow(total, "shard int, tokens long, distinct long").collect())
    write_empty_shards(words, {row.shard for row in rows})
    return Vocabulary(words, bits, sum(row.tokens for row in rows), sum(row.distinct for row in rows))


def train(texts: DataFrame) -> NgramModel:
    """Count the words of all texts (a null text is an empty one) and write the model to the shared folder."""
    folder = new_folder(texts, "ngrams")
    vocabulary = count_words(texts, folder)
    bits = vocabulary.bits
    triples = RunCounts(f"{folder}/triples", ("count",))
    contexts = RunCounts(f"{folder}/contexts", CONTEXT)
    pairs = RunCounts(f"{folder}/pairs", ("follows",))
    words = RunCounts(f"{folder}/words", ("follows", *CONTEXT))

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        runs = [np.concatenate(column) for column in zip(*held)]
        runs, counts = summed(leading_bits(*runs), runs, np.ones(len(runs[0]), "u1"))
        return packed_rows(*runs, *counts)

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in pieces(batch):
                runs = vocabulary.runs(piece.column("text"))
                shards = shard_beside(runs.first, runs.parts, runs.before, bits)
                held.append(tuple(map(narrow, (shards, runs.first, runs.before, runs.second, runs.parts))))
                size += len(shards)
                if size >= HELD_KEYS:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    def summary(number: int, counts: np.ndarray) -> pa.RecordBatch:
        return packed_rows(np.array([number]), *np.append(counts_of_counts(counts), len(counts)).reshape(-1, 1))

    def count_triples(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        *runs, counts = unpacked(table, 5)
        first, before, second, _ = runs
        (first, before, second, parts), (counts,) = summed(run_keys(before, first, second), runs, counts)
        triples.write(shard, run_keys(before, first, second), counts)
        keys = run_keys(before, first)
        (keys,), known = summed(keys, [keys], *context_of(counts))
        often = known[0] > 1
        contexts.write(shard, keys[often], *(values[often] for values in known))
        runs = [shard_beside(first, parts, second, bits), first, second]
        runs, seen = summed(leading_bits(*runs), runs, np.ones(len(first), "u1"))
        return pa.Table.from_batches([packed_rows(*runs, *seen), summary(TRIPLES, counts)])

    def count_pairs(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:
            return table
        *runs, seen = unpacked(table, 3)
        (first, second), (seen,) = summed(run_keys(*runs), runs, seen)
        pairs.write(shard, run_keys(first, second), seen)
        none = np.zeros(len(first), "u1")
        stats = zip([np.ones(len(first), "u1"), *[none] * 4], [none, *context_of(seen)])
        numbers = np.concatenate([second, first])
        runs = [word_shards(numbers, vocabulary), numbers]
        runs, stats = summed(leading_bits(*runs), runs, *map(np.concatenate, stats))
        return pa.Table.from_batches([packed_rows(*runs, *stats), summary(PAIRS, seen)])

    def count_single(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        if shard < 0:
            totals = unpacked(table, 5).sum(1)
        else:
            numbers, *stats = unpacked(table, 6)
            (numbers,), stats = summed(numbers, [numbers], *stats)
            words.write(shard, run_keys(numbers), *stats)
            totals = np.append(counts_of_counts(stats[0]), np.count_nonzero(stats[0] > 2))
        return pa.table({"shard": pa.array([shard], pa.int32()), "totals": [totals.astype("i8").tolist()]})

    rows = (
        texts.select("text").mapInArrow(partial, ROW_SCHEMA)
        .groupBy("shard").applyInArrow(count_triples, ROW_SCHEMA)
        .groupBy("shard").applyInArrow(count_pairs, ROW_SCHEMA)
        .groupBy("shard").applyInArrow(count_single, "shard int, totals array<long>")
        .collect()
    )
    of_triples, of_pairs = (next((row.totals for row in rows if row.shard == n), [0] * 5) for n in (TRIPLES, PAIRS))
    *seen, often = np.sum([row.totals for row in rows if row.shard >= 0], axis=0) if rows else [0] * 5
    followed = of_pairs[-1]
    word_off = discounts(np.array(seen))
    freed = word_off[1] * seen[0] + word_off[2] * seen[1] + word_off[3] * often
    return NgramModel(
        vocabulary, triples, contexts, pairs, words, followed,
        discounts(np.array(of_triples[:4])), discounts(np.array(of_pairs[:4])), word_off,
        float(freed / followed) if followed else 1.0)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs`` with scores of each whole text: log10 of its probability under the model.

    Tokens are the words and the end of the text, so a null or empty text has
    one. Adds n_tokens, n_known (tokens seen in training), base_score (the score by
    single counts plus one) and score. 10 ** (-score / n_tokens) is the perplexity.
    """
    def start():
        return score

    def score(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        runs = model.vocabulary.runs(piece.column("text"))
        likely, counts, begins = model.score(runs), runs.counts, runs.begins
        base = np.log10((counts.astype(float) + 1) / (model.tokens + model.distinct + 1))
        return {
            "n_tokens": pa.array(np.diff(np.append(begins, len(counts)))),
            "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), begins)),
            "base_score": pa.array(np.add.reduceat(base, begins)),
            "score": pa.array(np.add.reduceat(np.log10(likely), begins)),
        }

    return map_documents(docs, "n_tokens long, n_known long, base_score double, score double", start)
