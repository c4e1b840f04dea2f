"""Named reports and jobs over a folder of the service's tables.

Each report is a function of ``(spark, folder)``. Reports whose result SQL can
state exactly ship a DuckDB query in a ``.sql`` file of the same name beside
this module; :func:`reference_sql` reads it so tests can compare both engines.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB query that states what report ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every report that has a reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
