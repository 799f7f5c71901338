"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same rows as the Spark query of the
same name over the raw tables registered as views under their own names. They
are used to test the Spark implementations, not to run them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
