"""Data quality checks on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.star import FACT_COLUMNS, Star

# The integrity checks, in report order.
CHECKS = [
    "customer_key_null",
    "customer_key_repeated",
    "product_key_null",
    "product_key_repeated",
    "fact_order_date_null",
    "fact_customer_key_null",
    "fact_product_key_null",
    "fact_customer_orphan",
    "fact_product_orphan",
]

DIMENSION_CHECKS = CHECKS[:4]


class StarIntegrityError(ValueError):
    """A dimension key is null or repeated."""


def _dimension_checks(dim: DataFrame, key: str, prefix: str) -> DataFrame:
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias(f"{prefix}_null"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias(
            f"{prefix}_repeated"
        ),
    )


def _fact_key_checks(fact: DataFrame, dim: DataFrame, key: str, prefix: str, count_undated: bool) -> DataFrame:
    """Null keys and orphans of one fact key, from one pass grouped by that key.

    Fact rows are counted per key first, so the join against the dimension's
    keys sees one row per key and a key holding a large share of lines
    costs nothing extra. Undated rows can be counted in the same pass.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if count_undated:
        aggs.append(F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated"))
    per_key = fact.groupBy(key).agg(*aggs)
    known = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    marked = per_key.join(known, key, "left")
    k, n = F.col(key), F.col("n")
    totals = [
        F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).alias(f"fact_{prefix}_key_null"),
        F.coalesce(F.sum(F.when(k.isNotNull() & F.col("_known").isNull(), n)), F.lit(0)).alias(f"fact_{prefix}_orphan"),
    ]
    if count_undated:
        totals.insert(0, F.coalesce(F.sum("undated"), F.lit(0)).alias("fact_order_date_null"))
    return marked.agg(*totals)


def validate_star(star: Star) -> DataFrame:
    """One row per integrity check with the number of failing rows.

    The fact table is read twice, once grouped by each dimension key.
    """
    fact = star.fact
    parts = [
        _dimension_checks(star.customers, "customer_key", "customer_key"),
        _dimension_checks(star.products, "product_key", "product_key"),
        _fact_key_checks(fact, star.customers, "customer_key", "customer", True),
        _fact_key_checks(fact, star.products, "product_key", "product", False),
    ]
    rows = None
    for part in parts:
        long = part.unpivot([], part.columns, "check", "failing_rows").select(
            "check", F.col("failing_rows").cast("bigint")
        )
        rows = long if rows is None else rows.unionByName(long)
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check"))
    return rows.orderBy(order)


def failing_dimension_checks(checks: DataFrame) -> list[str]:
    """The dimension key checks with failing rows, as ``check=count`` texts."""
    failing = checks.where(F.col("check").isin(DIMENSION_CHECKS) & (F.col("failing_rows") > 0)).collect()
    return [f"{r['check']}={r['failing_rows']}" for r in failing]


def require_valid_dimensions(checks: DataFrame) -> None:
    """Raise ``StarIntegrityError`` when a dimension key check fails."""
    failing = failing_dimension_checks(checks)
    if failing:
        raise StarIntegrityError(f"dimension key checks failed: {', '.join(failing)}")


def repeated_fact_lines(star: Star) -> DataFrame:
    """Order lines occurring more than once as identical rows, with their count.

    Grouping treats nulls as equal. Partial aggregation collapses copies in
    each task before the shuffle, so even a hot group moves few rows.
    """
    groups = star.fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).orderBy(F.col("copies").desc(), *FACT_COLUMNS)
