"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str):
    """Run ``sql`` with DuckDB over the Parquet tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(tables_dir, name)}'")
    return con.execute(sql).fetchall()


def assert_same_rows(got, want):
    g, w = as_bag(got), as_bag(want)
    if g != w:
        only_got = [r for r in g if r not in w][:5]
        only_want = [r for r in w if r not in g][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected\nonly in result: {only_got}\nonly expected: {only_want}"
        )
