"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` here runs over the landed tables registered as views under
their table names and returns that job's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
