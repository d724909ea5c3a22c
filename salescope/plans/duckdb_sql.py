"""DuckDB SQL restating what each query returns, for cross-checking results.

Each ``<query>.sql`` file in the ``sql`` folder beside this module reads the
tables as DuckDB views named after them (``fact_sales``, ``dim_customers``,
``dim_products``, ``sales_feed``, ``catalog_lines``, ``outlet_sales``) and returns the rows the
Spark query must return. The SQL is written independently of the Spark code,
with integer arithmetic for every rounded ratio.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
