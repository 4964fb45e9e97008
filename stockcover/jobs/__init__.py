"""One function per published query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the planning tables as ``<name>.parquet``.
Beside the job modules, ``<query>.sql`` files state in plain SQL (DuckDB
dialect, tables registered as views under their names) what a query returns;
the test-suite compares the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(query: str) -> str:
    """The plain-SQL statement of what ``query`` returns."""
    return (_HERE / f"{query}.sql").read_text()


def sql_queries() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
