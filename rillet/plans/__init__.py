"""Ready-made jobs: each takes (spark, tables_dir) and returns the job's result DataFrame.

Where a job's result can be stated in plain SQL, the statement lives beside the
code in ``plans/sql/<job>.sql``, written for DuckDB over the same parquet
tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
