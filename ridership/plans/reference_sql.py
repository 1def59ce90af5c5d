"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the tables registered as views under their
table names. The SQL is written independently of the Spark plans and serves as their test.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    folder = resources.files("ridership.plans").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
