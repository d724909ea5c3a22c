"""Named sales measures and grouping at any grain."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measure name -> aggregate expression over order lines.
MEASURES: dict[str, Callable[[], Column]] = {
    "total_revenue": lambda: F.sum("sales_amount"),
    "total_orders": lambda: F.count_distinct("order_number"),
    "total_customers": lambda: F.count_distinct("customer_key"),
    "total_quantity": lambda: F.sum("quantity"),
    "total_products": lambda: F.count_distinct("product_key"),
    "first_order_date": lambda: F.min("order_date"),
    "last_order_date": lambda: F.max("order_date"),
}
# Measures that count distinct values -> the column they count.
DISTINCT = {"total_orders": "order_number", "total_customers": "customer_key", "total_products": "product_key"}


def measure(name: str) -> Column:
    return MEASURES[name]().alias(name)


def summarize(df: DataFrame, by: Sequence[str | Column], measures: Sequence[str]) -> DataFrame:
    """Group ``df`` by ``by`` and compute the named ``measures``.

    Sums combine map-side before the shuffle; each distinct count shuffles on
    (group, value), so a hot group is spread over many tasks. Several distinct
    counts get a scan each, since a task would hold the pairs of all of them at
    once in a common one. So does one count of orders beside many measures.
    """
    counted = [m for m in measures if m in DISTINCT]
    plain = [m for m in measures if m not in DISTINCT]
    if not counted or len(counted) == 1 and len(plain) < 3:
        return df.groupBy(*by).agg(*[measure(m) for m in measures])
    # The other measures go with a key, which takes less room than an order number.
    carrier = [m for m in counted if m != "total_orders"][:1] if plain else []
    parts = [df.select(*by, F.col(DISTINCT[m]).alias(m)).distinct() for m in counted if m not in carrier]
    if plain:
        parts.append(df.groupBy(*by, *[F.col(DISTINCT[m]).alias(m) for m in carrier]).agg(*[measure(m) for m in plain]))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    merge = {"first_order_date": F.min, "last_order_date": F.max} | dict.fromkeys(counted, F.count)
    return stacked.groupBy(*stacked.columns[: len(by)]).agg(*[merge.get(m, F.sum)(m).alias(m) for m in measures])


def order_period(df: DataFrame, date_col: str = "order_date", monthly: bool = True) -> DataFrame:
    """Add ``order_year`` (and ``order_month``) from ``date_col``."""
    out = df.withColumn("order_year", F.year(date_col))
    if monthly:
        out = out.withColumn("order_month", F.month(date_col))
    return out
