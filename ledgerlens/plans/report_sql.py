"""Plain SQL statements of what some reports return, kept beside the reports as a cross-check.

Each ``sql/<report>.sql`` file is a self-contained query over the raw tables ``tx_lines``,
``block_lines``, ``contract_lines`` and ``scam_json``, written for DuckDB.  The test suite runs
them against the same Parquet tables and compares with the Spark reports.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def report_sql(name: str) -> str:
    """The SQL text stating what report ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    """Names of all reports that have an SQL statement of their result."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


# Reports whose SQL states the result only within an error bound: relative tolerance per report.
TOLERANCES = {"address_pagerank": 1e-4}


def reports_with_exact_sql() -> list[str]:
    """Reports whose SQL statement gives their exact result."""
    return [name for name in reports_with_sql() if name not in TOLERANCES]
