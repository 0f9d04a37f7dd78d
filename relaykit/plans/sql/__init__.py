"""DuckDB reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over views named as the raw tables, the same rows as the query
of that name. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
