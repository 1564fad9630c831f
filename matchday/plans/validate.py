"""Checks a new table version must pass before it becomes current."""

from __future__ import annotations


class ValidationError(RuntimeError):
    """A new table version failed its checks; the old version stays current."""


def check_observed(metrics: dict, table: str, allow_empty: bool = False) -> int:
    """Checks on the key metrics of a written version.

    The key of every table checked this way is unique by construction (it is
    the grouping key of the final aggregate), so rows present and no NULL
    key complete the check.
    """
    if metrics["rows"] == 0 and not allow_empty:
        raise ValidationError(f"{table}: no rows")
    if metrics["null_keys"]:
        raise ValidationError(f"{table}: {metrics['null_keys']} rows with a NULL key")
    return metrics["rows"]
