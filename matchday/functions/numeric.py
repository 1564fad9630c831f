"""Ratios that never raise on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 1, digits: int = 2) -> Column:
    """``numerator * scale / denominator`` rounded to ``digits`` decimals.

    The quotient is rounded from its exact value, halves away from zero, so
    23/40 gives 0.58. Integer arithmetic gives that exactly: with
    ``m = 10**digits``, the result is ``floor((2*m*scale*|a| + |b|) / (2*|b|)) / m``
    with the sign of ``a * b``. A zero or NULL divisor or a NULL numerator
    gives NULL.
    """
    m = 10 ** digits
    a = numerator.cast("long")
    b = denominator.cast("long")
    magnitude = F.floor(
        (F.abs(a) * (2 * m * scale) + F.abs(b)) / (F.abs(b) * 2)
    )
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    return F.when(b != 0, signed.cast("double") / m)
