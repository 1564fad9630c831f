"""Mixing documents to target shares of tokens by source, language and topic.

The tokens of every combination are counted once in Spark. Iterative
proportional fitting (raking) then scales this table in turn until its margins
meet all three sets of targets, and documents are drawn by the resulting
probabilities.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchday.llm.components import settle

MARGINS = ("source", "lang", "topic")

# A document's topic is the first of which it matches a rule; any other is "prose".
# A rule is a pattern and the strings, in lower case, of which every match has one: a
# plain search for them is far cheaper and spares most texts the pattern. They have no
# "i", whose lower case depends on the locale.
TOPICS = {
    "legal": [
        (r"(?i)\b(licen[cs]e|copyright|all rights reserved|warranty)\b", ("cense", "cence", "copyr", "reserved", "warranty")),
    ],
    "code": [
        (r"(?m)[{};]\s*$", ("{", "}", ";")),
        (r"(?m)^\s*(def|class|import|return|function|var|const)\b", ("def", "class", "mport", "return", "funct", "var", "const")),
    ],
    "contact": [
        (r"[\w.+-]@[\w-]+\.\w", ("@",)),
        (r"(?i)https?://", ("://",)),
        (r"\+\d[\d ()-]{7}", ("+",)),
    ],
}
# Stands for all categories that given targets don't name.
OTHER = "(other)"
# A table with more combinations of sources, languages and topics is fitted in Spark, not in memory.
LOCAL_CELLS = 1 << 21


def topic_of(text: Column, topics: dict[str, list[tuple[str, tuple[str, ...]]]] = TOPICS) -> Column:
    topic, lowered = F.lit("prose"), F.lower(text)
    for name in reversed(topics):
        matched = [
            reduce(Column.__or__, [lowered.contains(part) for part in parts]) & text.rlike(pattern)
            for pattern, parts in topics[name]]
        topic = F.when(reduce(Column.__or__, matched), name).otherwise(topic)
    return topic


def rake(tokens: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-6, rounds: int = 1000) -> np.ndarray:
    """Scale a table until its sums along each axis have the shares in ``targets``.

    Targets of categories without tokens are left out and the others scaled up.
    """
    fitted = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            now = fitted.sum(axis=others)
            wanted = np.where(now > 0, target, 0)
            wanted = wanted / max(wanted.sum(), 1e-300)
            worst = max(worst, np.abs(now - wanted).max(initial=0))
            fitted = fitted * np.expand_dims(wanted / np.where(now > 0, now, 1), others)
        if worst < tolerance:
            break
    return fitted


def rake_in_spark(cells: DataFrame, tolerance: float = 1e-6, rounds: int = 1000) -> DataFrame:
    """``cells`` with their share as ``rake`` fits it, for tables too large for one process.

    ``cells`` has tokens and, for each margin, its category and that category's target.
    Ends when a round moves less than ``tolerance`` of all shares, as it does in time
    even if no table can meet all targets.
    """
    wanted = reduce(Column.__and__, [F.col(f"{margin}_target") > 0 for margin in MARGINS])
    fitted = cells.withColumn("share", F.when(wanted, F.col("tokens").cast("double")).otherwise(0.0))
    scale = {}
    for margin in MARGINS:
        held = fitted.where("share > 0").groupBy(margin).agg(F.first(f"{margin}_target").alias("target"))
        scale[margin] = held.agg(F.sum("target")).first()[0] or 1.0
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("share"))
        for margin in MARGINS:
            now = fitted.groupBy(margin).agg(F.sum("share").alias("now"))
            target = F.when(F.col("now") > 0, F.col(f"{margin}_target") / scale[margin]).otherwise(0.0)
            fitted = fitted.join(now, margin).withColumn(
                "share", F.when(F.col("now") > 0, F.col("share") * target / F.col("now")).otherwise(0.0)).drop("now")
        change = Observation()
        fitted = settle(fitted.observe(change, F.sum(F.abs(F.col("share") - F.col("before"))).alias("moved")))
        if (change.get["moved"] or 0) < tolerance:
            break
    return fitted


def cell_rates(
    cells: DataFrame, keep: float, exponent: float, targets: dict[str, dict[str, float]], local_cells: int = LOCAL_CELLS,
) -> DataFrame:
    """source, lang, topic and rate: how often to draw each document of a cell. ``cells`` has the tokens of each."""
    total, *sizes = cells.agg(F.sum("tokens"), *[F.count_distinct(margin) for margin in MARGINS]).first()
    for margin in MARGINS:
        if targets.get(margin):
            shares = F.create_map(*[F.lit(part) for item in targets[margin].items() for part in item])
            rest = float(max(0, 1 - sum(targets[margin].values())))
            target = F.coalesce(F.try_element_at(shares, F.col(margin)), F.lit(rest)).cast("double")
            cells = cells.withColumn(f"{margin}_target", target)
        else:
            sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias(f"{margin}_target"))
            cells = cells.join(sums, margin)
    if math.prod(sizes) > local_cells:
        rate = F.lit(float(keep * (total or 0))) * F.col("share") / F.col("tokens")
        return rake_in_spark(settle(cells)).select(*MARGINS, rate.alias("rate"))
    table = cells.toArrow()
    at, wanted = [], []
    for margin in MARGINS:
        _, first, codes = np.unique(table.column(margin).to_numpy().astype(str), return_index=True, return_inverse=True)
        at.append(codes)
        wanted.append(table.column(f"{margin}_target").to_numpy()[first])
    counts = table.column("tokens").to_numpy()
    tokens = np.zeros([len(target) for target in wanted])
    tokens[tuple(at)] = counts
    rates = keep * rake(tokens, wanted)[tuple(at)] * tokens.sum() / counts
    found = table.select(MARGINS).append_column("rate", pa.array(rates, pa.float64()))
    return settle(cells.sparkSession.createDataFrame(found).coalesce(1))


def mix_sources(
    docs: DataFrame,
    keep: float = 0.5,
    exponent: float = 0.7,
    targets: dict[str, dict[str, float]] | None = None,
    seed: int = 1,
    repeat: bool = False,
) -> DataFrame:
    """A sample of ``docs`` with about ``keep`` of all tokens, its margins at their targets.

    ``targets`` gives shares by category for any of source, lang and topic; a
    margin without any gets its own shares to the power ``exponent``, which lifts
    small categories. Those that given targets don't name share what the targets
    leave. Adds topic, mix_probability and mix_weight: a cell that would have to be
    drawn more than once is drawn whole and weighs more than 1. With ``repeat`` its
    documents come as often as they would weigh, on average, and each copy weighs 1.
    Tokens are words.

    A null source or lang is a category of its own. Texts without words have no
    tokens and are drawn with probability ``keep``. The draw depends on doc_id and
    ``seed`` alone, so rows that share an id, or have none, stay or go together.
    """
    targets = targets or {}
    added = {"topic", "mix_cell", "mix_probability", "mix_weight"}
    own = [docs[name] for name in docs.columns if name.lower() not in added]
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    topic = topic_of(F.coalesce("text", F.lit("")))
    named = [F.coalesce(F.col(name).cast("string"), F.lit("(none)")) for name in MARGINS[:2]]

    cell = [_pooled(name, targets.get(margin)).alias(margin) for margin, name in zip(MARGINS, [*named, topic])]

    # One pass over the texts: tokens by topic and by every source and language.
    cells = docs.select(*cell, words.alias("tokens")).groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    rates = cell_rates(settle(cells.where("tokens > 0")), keep, exponent, targets)
    rates = rates.select(F.struct(*MARGINS).alias("mix_cell"), F.col("rate").alias("mix_weight"))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53))
    out = docs.select(*own, topic.alias("topic"), F.struct(*cell).alias("mix_cell"))
    out = out.join(rates, "mix_cell", "left").drop("mix_cell").na.fill(keep, ["mix_weight"])
    out = out.withColumn("mix_probability", F.least("mix_weight", F.lit(1.0)))
    if repeat:
        whole = F.floor("mix_weight")
        copies = (whole + (drawn < F.col("mix_weight") - whole).cast("long")).cast("int")
        return out.withColumn("mix_weight", F.explode(F.array_repeat(F.lit(1.0), copies)))
    out = out.withColumn("mix_weight", F.greatest("mix_weight", F.lit(1.0)))
    return out.where(drawn < F.col("mix_probability"))


def _pooled(name: Column, named: dict[str, float] | None) -> Column:
    return F.when(name.isin(list(named)), name).otherwise(OTHER) if named else name
