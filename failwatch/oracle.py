"""Reference SQL for the exact queries, used to test the Spark jobs.

Each ``operators/sql/<query>.sql`` file states in plain DuckDB SQL what its
query returns, over views named after the input tables (``fail_records``,
``securities``, ``counterparties``, ``market_holidays``, ``market_regimes``).
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "operators", "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
