"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["fact_sales", "dim_customers", "dim_products", "sales_feed", "catalog_lines", "outlet_sales"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when the Spark rows equal the DuckDB rows as multisets, else a message."""
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    s_cols = spark_df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols] or s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    s_rows = normalized(tuple(r) for r in spark_df.collect())
    d_rows = normalized(d_rows)
    if s_rows == d_rows:
        return None
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in d_set][:3]
    only_d = [r for r in d_rows if r not in s_set][:3]
    return f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)} only_spark={only_s} only_duckdb={only_d}"
