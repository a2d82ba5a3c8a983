"""Reference SQL for the batch queries, as DuckDB statements over the feeds.

Each ``<query>.sql`` file beside this module states the query's result
independently of the Spark plan (direct window fan-out instead of panes,
plain window functions instead of chunked scans).  The feeds are expected as
views named after them (``user_behavior``, ``access_log`` ...).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(query: str) -> str:
    """The reference SQL text of ``query``."""
    return (_HERE / f"{query}.sql").read_text()


def queries_with_reference_sql() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
