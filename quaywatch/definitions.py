"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark code.

Each ``sql`` directory defines the queries of its sibling modules. The SQL is deliberately naive,
using per-vessel windows and self joins, and is only suitable for small datasets. It references
input tables by name, and the shared CTEs in ``operators/sql`` by file name.
"""

from __future__ import annotations

import re
from importlib.resources import files

# In dependency order: each CTE may reference earlier ones.
SHARED_CTES = (
    "decoded_messages",
    "screened_messages",
    "accepted_messages",
    "cleaned_staging",
    "track_pings",
    "zone_runs",
    "terminal_visits",
    "confirmed_exits",
    "completed_stays",
    "terminal_moves",
)
_QUERY_PACKAGES = ("reports", "plans", "streaming", "models")


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained SQL for every query with an exact, deterministic result, keyed by query name."""
    package = files("quaywatch")
    ctes = {
        name: (package / "operators" / "sql" / f"{name}.sql").read_text()
        for name in SHARED_CTES
    }
    sql_files = (
        path for name in _QUERY_PACKAGES for path in (package / name / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): _prepend_ctes(path.read_text(), ctes)
        for path in sql_files
    }


def _prepend_ctes(query: str, ctes: dict[str, str]) -> str:
    required_ctes: list[str] = []
    for name in reversed(ctes):
        if re.search(rf"\b{name}\b", "\n".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS (\n{ctes[name]})")
    return (
        f"WITH {', '.join(required_ctes)}\nSELECT * FROM (\n{query})"
        if required_ctes
        else query
    )
