"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each text is a query over the input tables registered as views under
their own names. Tests run it with DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def with_current_standings(body: str) -> str:
    """``body`` with the current standings available as CTE ``standings``."""
    return f"WITH standings AS (\n{load('current_standings')}\n)\n{body}"


def with_players(body: str) -> str:
    """``body`` with CTEs ``standings``, ``players_json``, ``players_csv`` and ``players``."""
    return (
        f"WITH standings AS (\n{load('current_standings')}\n),\n"
        f"players_json AS (\n{load('players_json_ingest')}\n),\n"
        f"players_csv AS (\n{load('players_csv_ingest')}\n),\n"
        f"players AS (\n{load('players_table')}\n)\n{body}"
    )


def with_history(body: str) -> str:
    """``body`` with the snapshot history available as CTE ``history``."""
    return f"WITH history AS (\n{load('snapshot_history')}\n)\n{body}"
