"""Reference SQL for the queries whose result plain SQL can state.

Each ``.sql`` file in ``plans/sql`` computes, in portable SQL over the raw
tables registered as views under their names, what the Spark job of the same
name returns.  Tests run both and compare.  Jobs that depend on arrival order
(latest version of an order or review) have no such file: SQL over an
unordered table cannot say which row came last.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
