"""Table maintenance: catalog merges, feed upserts and the incremental rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.sources import feed as feed_source
from salescope.sources.star import DEFAULT_BROADCAST_ROWS, FACT_COLUMNS, PRODUCT_COLUMNS, Star, fits_broadcast


def merge_catalog(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert parsed catalog rows into the product dimension.

    For each ``product_key`` the catalog row with the highest
    ``line_number`` replaces the whole product row, nulls included; other
    products stay as they are and new keys are added. The result depends
    only on the inputs, so rerunning it gives the same table.
    """
    w = Window.partitionBy("product_key").orderBy(F.col("line_number").desc())
    winners = (
        catalog.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(*PRODUCT_COLUMNS)
    )
    untouched = products.join(winners.select("product_key"), "product_key", "left_anti").select(*PRODUCT_COLUMNS)
    return untouched.unionByName(winners)


def upsert_lines(fact: DataFrame, lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Merge validated feed lines into the fact table.

    For every ``(order_number, product_key)`` in ``lines`` the latest line
    (by ``arrived_at``, then ``feed_id``) replaces all fact rows with that
    key, leaving one; fact rows with other keys or a null key are kept as
    they are, copies included; new keys are appended.
    """
    latest = feed_source.latest_versions(lines)
    keys = latest.select(*feed_source.LINE_KEY)
    if fits_broadcast(keys, broadcast_rows):
        keys = F.broadcast(keys)
    kept = fact.join(keys, feed_source.LINE_KEY, "left_anti").select(*FACT_COLUMNS)
    return kept.unionByName(latest.select(*FACT_COLUMNS))


ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("total_revenue", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("cumulative_revenue", T.LongType()),
        T.StructField("cumulative_orders", T.LongType()),
        T.StructField("cumulative_customers", T.LongType()),
        T.StructField("cumulative_quantity", T.LongType()),
        T.StructField("month", T.StringType()),
    ]
)

_MEASURES = ["total_revenue", "total_orders", "total_customers", "total_quantity"]


def _carry(previous: int | None, current: int | None) -> int | None:
    """Running sum of non-null values: null until the first non-null value."""
    if current is None:
        return previous
    return current if previous is None else previous + current


def _read_rollup(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(ROLLUP_SCHEMA).parquet(table)
    except Exception as exc:  # the table does not exist before its first month
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def incremental_monthly_rollup(star: Star, table: str, *, stop_after: int | None = None) -> DataFrame:
    """Extend the monthly running-metrics table at ``table`` month by month.

    Months present in the dated lines are processed in calendar order. Each
    new month's row is derived from that month's measures and the previous
    month's cumulative row only, and is appended to the table (partitioned
    by ``month``) before the next month starts. A rerun resumes at the first
    month not yet in the table; ``stop_after`` processes at most that many
    months (to run in bounded steps). The newest month of the table may have been
    open when it was written: if its lines have changed, its row is replaced.
    Earlier months count as closed. The finished table then equals a full
    recomputation of the running metrics.
    """
    spark = star.fact.sparkSession
    existing = _read_rollup(spark, table)
    done: dict[str, dict] = {}
    if existing is not None:
        done = {r["month"]: r.asDict() for r in existing.collect()}
    last_done = max(done) if done else None

    lines = star.dated_lines().withColumn("month", F.date_format("order_date", "yyyy-MM"))
    if last_done is not None:
        lines = lines.where(F.col("order_date") >= F.lit(dt.date.fromisoformat(last_done + "-01")))
    # Measures of the months still to process: one row per calendar month.
    pending = (
        lines.groupBy("month")
        .agg(
            F.sum("sales_amount").alias("total_revenue"),
            F.count_distinct("order_number").alias("total_orders"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("month")
        .collect()
    )
    previous = {f"cumulative_{m[6:]}": None for m in _MEASURES}
    if last_done is not None:
        if any(row["month"] == last_done and all(row[m] == done[last_done][m] for m in _MEASURES) for row in pending):
            previous = done[last_done]
            pending = [row for row in pending if row["month"] > last_done]
        elif len(done) > 1:
            previous = done[sorted(done)[-2]]
    processed = 0
    for row in pending:
        if stop_after is not None and processed >= stop_after:
            break
        year, month = (int(x) for x in row["month"].split("-"))
        new = {"order_year": year, "order_month": month, "month": row["month"]}
        for m in _MEASURES:
            new[m] = row[m]
            cum = f"cumulative_{m[6:]}"
            new[cum] = _carry(previous[cum], row[m])
        row_of_month = spark.createDataFrame([new], ROLLUP_SCHEMA).write.partitionBy("month")
        row_of_month.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
        previous = new
        processed += row["month"] != last_done
    result = _read_rollup(spark, table)
    columns = [f.name for f in ROLLUP_SCHEMA.fields if f.name != "month"]
    if result is None:
        return spark.createDataFrame([], ROLLUP_SCHEMA).select(*columns)
    return result.select(*columns).orderBy("order_year", "order_month")
