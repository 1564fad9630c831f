"""Players who may be listed under two ids.

Comparing every player with every other one is out of the question, so pairs are
looked up by what two matching players must share: two of year, month and day of birth,
and one of three parts of the name, since two edits leave at least one part whole and move it by
at most two letters.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_EDITS = 2
PARTS = MOST_EDITS + 1


@F.pandas_udf(T.StringType())
def name_letters(names: pd.Series) -> pd.Series:
    """Names in lower case without accents, blanks and punctuation."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name).lower() if c.isalpha()))


def identities(elements: DataFrame) -> DataFrame:
    """player_id, letters of the full name, and birth as its three parts, for players with both."""
    full = F.concat(F.coalesce("firstname", F.lit("")), F.coalesce("lastname", F.lit("")))
    people = elements.select(F.col("id").alias("player_id"), full.alias("full"), F.col("birth_date").alias("birth")).filter(
        F.col("player_id").isNotNull() & F.col("birth").rlike(r"^\d{4}-\d\d-\d\d\z") & F.col("birth").try_cast("date").isNotNull())
    known = people.distinct().select("player_id", name_letters("full").alias("letters"), F.split("birth", "-").alias("birth"))
    return known.filter(F.col("letters") != "").distinct()


def _part(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a part of a name of some length."""
    start = F.floor(length * number / PARTS)
    return start, F.floor(length * (number + 1) / PARTS) - start


def _birth_keys() -> Column:
    pairs = [F.concat_ws("-", F.lit(a), F.get("birth", a), F.lit(b), F.get("birth", b)) for a, b in combinations(range(3), 2)]
    return F.explode(F.array(*pairs)).alias("birth_key")


def possible_duplicates(people: DataFrame) -> DataFrame:
    """player_id, other_id and edits for every two ids whose names differ by at most two letters and births in at most one part.

    ``people`` comes from ``identities``. A name looks for the parts of names as long as itself or up to
    two letters shorter.
    """
    length = F.length("letters")
    person = F.struct("player_id", "letters", "birth")
    parts = []
    for number in range(PARTS):
        start, size = _part(length, number)
        parts.append(F.struct(F.lit(number).alias("number"), F.substring("letters", start + 1, size).alias("text")))
    held = people.select(person.alias("one"), length.alias("length"), F.explode(F.array(*parts)).alias("part"), _birth_keys())

    sought = people.select(person.alias("two"), "letters", "birth", F.explode(F.sequence(length - MOST_EDITS, length)).alias("length"))
    sought = sought.filter("length > 0").withColumn("shift", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))))
    parts = []
    for number in range(PARTS):
        start, size = _part(F.col("length"), number)
        text = F.when(start + F.col("shift") >= 0, F.substring("letters", start + F.col("shift") + 1, size))
        parts.append(F.struct(F.lit(number).alias("number"), text.alias("text")))
    sought = sought.select("two", "length", F.explode(F.array(*parts)).alias("part")).filter(
        F.col("part.text").isNotNull()).distinct().select("two", "length", "part", F.col("two.birth").alias("birth"))
    sought = sought.select("two", "length", "part", _birth_keys())

    edits = F.levenshtein("one.letters", "two.letters", MOST_EDITS)
    pairs = held.join(sought, ["length", "part", "birth_key"]).filter(F.col("one.player_id") != F.col("two.player_id"))
    return pairs.select(
        F.least("one.player_id", "two.player_id").alias("player_id"),
        F.greatest("one.player_id", "two.player_id").alias("other_id"), edits.alias("edits"),
    ).filter("edits >= 0").groupBy("player_id", "other_id").agg(F.min("edits").alias("edits"))
