"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file here states, in DuckDB SQL over the landing tables
registered as views under their own names, what the job of the same name
returns. Tests compare every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
