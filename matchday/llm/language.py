"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent runs of one to three
letters, most frequent first. A text is compared by the out-of-place distance:
for each of its own most frequent runs, how far its rank lies from the rank in
the profile. The language at the smallest distance wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.frames import map_documents
from matchday.llm.words import pieces

UNKNOWN = "und"
# Letters get 18 bits each, so three fit beside the number of one of up to 1,024 texts.
LETTER_BITS, TEXT_BITS = 18, 10


@functools.cache
def letter_codes() -> np.ndarray:
    """A number from 2 for each letter, the same for both cases; 1 for any other character."""
    codes, letters = np.ones(0x110000, np.uint64), {}
    for point in range(0x110000):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            codes[point] = letters.setdefault(lower if len(lower) == 1 else character, len(letters) + 2)
    return codes


def frequent_runs(texts: list[str], most: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one to three letters of up to 1,024 texts: text number, run and count.

    They come by text, most frequent first and then by run; ``most`` for each
    text, or all. A gap between words counts as a letter next to the word's own.
    """
    joined = " " + " ".join(texts) + " "
    codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.array([len(t) + 1 for t in texts])
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths) << np.uint64(3 * LETTER_BITS)
    shift = np.uint64(LETTER_BITS)
    one, before, after = codes[1:], codes[:-1], np.append(codes[2:], np.uint64(1))
    letter = one > 1
    two = (before << shift) | one
    runs = np.concatenate([
        (text | one)[letter],
        (text | two)[(before > 1) | letter],
        (text | (two << shift) | after)[letter],
    ])
    runs.sort()
    starts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])[:len(runs)])
    counts = np.diff(np.append(starts, len(runs)))
    runs = runs[starts]
    of = (runs >> np.uint64(3 * LETTER_BITS)).astype(np.int64)
    order = np.argsort((of << 40) - counts, kind="stable")
    of, runs, counts = of[order], runs[order] & np.uint64((1 << 3 * LETTER_BITS) - 1), counts[order]
    if most is not None:
        first = np.searchsorted(of, np.arange(len(texts)))
        kept = np.arange(len(of)) - first[of] < most
        of, runs, counts = of[kept], runs[kept], counts[kept]
    return of, runs, counts


def _groups(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(piece), 1 << TEXT_BITS):
        yield piece.slice(start, 1 << TEXT_BITS)


def learn_profiles(labelled: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """The ``size`` most frequent runs of each value of lang, over all rows with a text and a lang.

    Profiles have a fixed size, so what the driver gets grows with the number of languages only.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                for group in _groups(piece):
                    langs, number = np.unique(np.array(group.column("lang").to_pylist(), object), return_inverse=True)
                    of, runs, counts = frequent_runs(group.column("text").to_pylist(), None)
                    keys = number[of]
                    for i, lang in enumerate(langs):
                        own, at = np.unique(runs[keys == i], return_inverse=True)
                        total = np.bincount(at, counts[keys == i], len(own)).astype(np.int64)
                        yield pa.record_batch({
                            "lang": pa.array([lang] * len(own), pa.string()),
                            "run": pa.array(own.astype(np.int64)), "n": pa.array(total)})

    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    top = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
        .mapInArrow(count, "lang string, run long, n long")
        .groupBy("lang", "run").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda row: (row.lang, row.rank)):
        profiles.setdefault(row.lang, []).append(row.run)
    return {lang: np.array(runs, np.uint64) for lang, runs in profiles.items()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 300) -> DataFrame:
    """``docs`` with lang_pred and a score from 0 (nothing in common) to 1 (the profile's own order).

    Only the text is looked at, the whole of it. A text that is null or has no
    letters is ``und`` with score 0, as is every text if there are no profiles.
    Equal distances go to the first language in alphabetical order.
    """
    langs = sorted(profiles)
    longest = max((len(runs) for runs in profiles.values()), default=0)

    def distances(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the sum of rank differences; and the runs compared."""
        of, runs, _ = frequent_runs(texts, size)
        first = np.searchsorted(of, np.arange(len(texts)))
        rank = np.arange(len(of)) - first[of]
        sums = np.zeros((len(langs), len(texts)))
        for i, lang in enumerate(langs):
            order = np.argsort(profiles[lang])
            held = profiles[lang][order]
            at = np.minimum(np.searchsorted(held, runs), len(held) - 1)
            away = np.where(held[at] == runs, np.minimum(np.abs(order[at] - rank), longest), longest)
            sums[i] = np.bincount(of, away, len(texts))
        return sums, np.bincount(of, minlength=len(texts))

    def start():
        return predict

    def predict(piece: pa.RecordBatch) -> dict[str, pa.Array]:
        names, scores = [], []
        for group in _groups(piece):
            texts = [text or "" for text in group.column("text").to_pylist()]
            if not langs:
                names += [UNKNOWN] * len(texts)
                scores += [0.0] * len(texts)
                continue
            sums, compared = distances(texts)
            best = sums.argmin(0)
            near = 1 - sums[best, np.arange(len(texts))] / np.maximum(compared * longest, 1)
            names += [langs[i] if n else UNKNOWN for i, n in zip(best, compared)]
            scores += np.where(compared > 0, near, 0.0).tolist()
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_documents(docs, "lang_pred string, score double", start)


def id_remainder(parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 for each doc_id, to hold documents out by; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts
