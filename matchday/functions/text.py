"""Text clean-up and parsing of typed numbers."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_maps() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    The table is derived from the Unicode database at import time so that
    typed digits of any script ("٣٣", "५") read as numbers.
    """
    source, target = [], []
    for code_point in range(sys.maxunicode + 1):
        ch = chr(code_point)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_maps()

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse_int_text(text: Column) -> Column:
    """Typed text to a 32-bit integer value, as BIGINT, else NULL.

    Accepts an optional '-' followed only by decimal digits of any script,
    with no blanks or other signs, inside the 32-bit range.
    """
    ascii_digits = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    well_formed = ascii_digits.rlike(r"^-?[0-9]+\z")
    # Long runs of digits overflow even a BIGINT; strip leading zeros first
    # and reject anything longer than a 32-bit value can be.
    negative = ascii_digits.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(ascii_digits, "^-", ""), "^0+(?=[0-9])", "")
    magnitude = F.when(F.length(digits) <= 10, digits.try_cast("long"))
    value = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(
        well_formed & value.between(INT32_MIN, INT32_MAX), value
    )


def strip_outer_blanks(text: Column) -> Column:
    """Remove leading and trailing white space, keeping case and inner text."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
