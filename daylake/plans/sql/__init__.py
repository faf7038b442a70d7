"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the Spark jobs.

Each file computes one report straight from the landed or stored tables, registered as views
under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text stored as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all stored reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
