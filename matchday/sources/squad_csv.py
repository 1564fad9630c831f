"""Legacy squad CSV exports, stored one text line per row.

Each line holds 16 headerless comma-separated fields; text is in double
quotes with backslash escapes. Lines are split inside the JVM with one
anchored regular expression, so a line either yields exactly 16 fields or
is set aside with its file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas

# Field order of the squad files.
FIELDS = [
    "player_id", "name", "nationality", "played", "minutes", "position", "shots", "goals",
    "goals_conceded", "assists", "passes", "key_passes", "accuracy", "yellow_cards",
    "red_cards", "team_id",
]
TEXT_FIELDS = {"name", "nationality", "position"}
# Text fields where the exporter wrote a bare 0 for a missing value.
ZERO_MEANS_NULL = {"nationality", "position"}

# Possessive groups and single-line mode: long names take no stack, and names may hold line breaks.
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FIELD = rf"({_QUOTED}|[^,\"]*)"
LINE_PATTERN = "(?s)^" + ",".join([_FIELD] * len(FIELDS)) + "$"
# One field with the comma before it; on a line of the right shape the
# successive matches are exactly its fields, in order.
FIELD_PATTERN = rf"(?s)(?:^|,)({_QUOTED}|[^,\"]*)"
INTEGER_PATTERN = r"^-?[0-9]+\z"
# One line of a file; quoted text may hold line breaks.
RECORD_PATTERN = r'(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"\r\n]++|")++'
FILE_PATTERN = r"^squad_([0-9]+)_([0-9]+)( \(1\))?\.csv$"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Squad files in folders ``s=<season>/t=<team id>``, as lines for ``player_rows``.

    A file holds one team's squad and is read whole, so that a name with a line break
    stays one field.
    """
    files = spark.read.text(folder, wholetext=True)
    name = F.format_string("squad_%d_%d.csv", F.col("s").cast("long"), F.col("t").cast("long"))
    lines = F.posexplode(F.regexp_extract_all("value", F.lit(RECORD_PATTERN), F.lit(0)))
    return files.select(name.alias("file_name"), lines.alias("line_no", "line")).withColumn("line_no", F.col("line_no") + 1)


def _unquote(raw: Column) -> Column:
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.regexp_replace(inner, r"(?s)\\(.)", "$1"))


def _text(raw: Column, name: str) -> Column:
    unquoted_null = (raw == "") | ((raw == "0") if name in ZERO_MEANS_NULL else F.lit(False))
    return F.when(raw.startswith('"'), _unquote(raw)).when(unquoted_null, F.lit(None)).otherwise(raw)


def split_lines(lines: DataFrame) -> DataFrame:
    """Raw fields of every non-empty line plus parse flags.

    Columns: file_name, line_no, line, season, is_copy, ``raw_<field>`` for
    the 16 fields, and ``ok`` when the line has 16 fields and the integer
    fields hold integers that fit their types. The integer check runs as
    one higher-order function over the field array, so the plan refers to
    the split line once instead of once per field.
    """
    non_empty = lines.filter(F.trim(F.col("line")) != "")
    split = non_empty.select(
        "file_name",
        "line_no",
        "line",
        F.regexp_extract("file_name", FILE_PATTERN, 1).try_cast("int").alias("season"),
        (F.regexp_extract("file_name", FILE_PATTERN, 3) != "").alias("is_copy"),
        F.col("line").rlike(LINE_PATTERN).alias("shape_ok"),
        F.regexp_extract_all("line", F.lit(FIELD_PATTERN), 1).alias("fields"),
    )
    types = dict(schemas.PLAYER_COLUMNS)
    checks = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(types[f].simpleString()).alias("t"))
        for i, f in enumerate(FIELDS) if f not in TEXT_FIELDS
    ])

    def integer_ok(check: Column) -> Column:
        value = F.get(F.col("fields"), check.getField("i"))
        fits = F.when(check.getField("t") == "bigint", value.try_cast("long").isNotNull()).otherwise(
            value.try_cast("int").isNotNull()
        )
        return value.rlike(INTEGER_PATTERN) & fits

    flagged = split.select(
        "file_name", "line_no", "line", "season", "is_copy", "fields",
        (F.col("shape_ok") & F.col("season").isNotNull() & (F.size("fields") == len(FIELDS))
         & F.forall(checks, integer_ok)).alias("ok"),
    )
    raw = [F.get(F.col("fields"), i).alias(f"raw_{f}") for i, f in enumerate(FIELDS)]
    return flagged.select("file_name", "line_no", "line", "season", "is_copy", "ok", *raw)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside: file name, line number and the raw line."""
    return split_lines(lines).filter(~F.col("ok")).select("file_name", "line_no", "line")


def player_rows(lines: DataFrame) -> DataFrame:
    """Typed player statistics from the well-formed lines, one row per key.

    A file and its ' (1)' copy give one row per (season, team_id,
    player_id); the original file's line is preferred, then the earliest.
    """
    split = split_lines(lines).filter(F.col("ok"))
    typed = []
    for name, dtype in schemas.PLAYER_COLUMNS:
        if name == "season":
            continue
        rc = F.col(f"raw_{name}")
        typed.append((_text(rc, name) if name in TEXT_FIELDS else rc.try_cast(dtype)).alias(name))
    rows = split.select("season", "is_copy", "file_name", "line_no", *typed)
    value = F.struct(*[n for n, _ in schemas.PLAYER_COLUMNS[3:]])
    order = F.struct(
        (~F.col("is_copy")).alias("original"),
        (-F.col("line_no")).alias("earlier"),
    )
    best = rows.groupBy("season", "team_id", "player_id").agg(F.max_by(value, order).alias("v"))
    return best.select(
        "season", "team_id", "player_id", *[F.col(f"v.{n}").alias(n) for n, _ in schemas.PLAYER_COLUMNS[3:]]
    )
