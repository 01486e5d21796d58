"""Plain-SQL statements of what the named queries return, one ``<query>.sql`` file each.

Each file states in plain SQL what its query returns, over the source tables
registered as views under their own names.  The tests run these statements in
DuckDB, an engine independent of Spark, and compare the results with the
Spark jobs.  Division guards (``NULLIF``) and integer half-up rounding mirror
the definitions of the jobs, since DuckDB's own division and rounding differ
from exact decimal arithmetic.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    """Every statement, keyed by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
