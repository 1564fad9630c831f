from pyspark.sql import functions as F

from matchday.functions import (
    group_order,
    parse_int_text,
    position_group,
    rounded_ratio,
    strip_outer_blanks,
)


def test_rounded_ratio_rounds_exact_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(23, 40), (1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 4), (4, None), (17, 21)],
        "a int, b int",
    )
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.58, 0.13, -0.13, 0.33, 0.67, 0.0, None, None, None, 0.81]


def test_rounded_ratio_percent(spark):
    df = spark.createDataFrame([(17, 21), (9, 11), (0, 10), (3, 0)], "a int, b int")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), scale=100)).collect()]
    assert got == [80.95, 81.82, 0.0, None]


def test_parse_int_text_accepts_digits_of_any_script(spark):
    cases = [
        ("5000", 5000), ("-1", -1), ("٣٣", 33), ("५", 5), ("𝟓", 5), ("0042", 42),
        (" 5000 ", None), ("4 7", None), ("1e3", None), ("abc", None), ("", None), (None, None),
        ("+5", None), ("--1", None), ("2147483647", 2147483647), ("2147483648", None),
        ("-2147483648", -2147483648), ("12\n", None), ("\n12", None), ("99999999999999999999999", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_int_text(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_strip_outer_blanks_keeps_case_and_inner_text(spark):
    df = spark.createDataFrame([("  Dorly Rangers ",), ("\tA  B\n",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(strip_outer_blanks(F.col("s"))).collect()]
    assert got == ["Dorly Rangers", "A  B", "x", None]


def test_position_group_is_case_sensitive_and_ordered(spark):
    df = spark.createDataFrame(
        [("Defender",), ("Central Midfielder",), ("Attacker",), ("Goalkeeper",), ("defender",), (None,),
         ("Defender/Midfielder",)],
        "p string",
    )
    got = [tuple(r) for r in df.select(position_group(F.col("p")), group_order(F.col("p"))).collect()]
    assert got == [
        ("Defender", 1), ("Midfielder", 2), ("Attacker", 3), ("Goalkeeper", 4), (None, None), (None, None),
        ("Defender", 1),
    ]
