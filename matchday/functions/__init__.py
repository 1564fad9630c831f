"""Column expressions shared by the jobs; all run inside the JVM."""

from matchday.functions.numeric import rounded_ratio
from matchday.functions.text import parse_int_text, strip_outer_blanks
from matchday.functions.positions import POSITION_GROUPS, group_order, position_group

__all__ = [
    "rounded_ratio",
    "parse_int_text",
    "strip_outer_blanks",
    "POSITION_GROUPS",
    "group_order",
    "position_group",
]
