"""Position groups of the squad reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Squad report groups in report order; a position belongs to the first group
# whose word it contains, compared case-sensitively.
POSITION_GROUPS = ("Defender", "Midfielder", "Attacker", "Goalkeeper")


def position_group(position: Column) -> Column:
    """The group word contained in ``position``; NULL for other or NULL positions."""
    expr = None
    for word in POSITION_GROUPS:
        expr = (F.when if expr is None else expr.when)(position.contains(word), F.lit(word))
    return expr


def group_order(position: Column) -> Column:
    """1 to 4 for the groups in report order; NULL when no group matches."""
    expr = None
    for order, word in enumerate(POSITION_GROUPS, start=1):
        expr = (F.when if expr is None else expr.when)(position.contains(word), F.lit(order))
    return expr
