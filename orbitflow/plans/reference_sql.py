"""Reference SQL for reports, in DuckDB's dialect, kept beside the plans.

Each ``sql/<report>.sql`` file states over the flat tables (``launch_records``,
``landed_pages``, ...) what the report of the same name returns, written
independently of the Spark plan; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
