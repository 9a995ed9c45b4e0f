"""The reports, one module per area.

Every report is ``report(t: Tables, ...parameters) -> DataFrame``.  Beside the
modules, ``<report>.sql`` files state the same result as an independent
DuckDB query over the raw tables (registered as views under their own names)
for the default parameters; the test-suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_query(name: str) -> str:
    """Text of the DuckDB query that states the result of report ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def check_queries() -> dict[str, str]:
    """All DuckDB check queries, by report name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
