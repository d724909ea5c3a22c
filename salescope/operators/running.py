"""Running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import materialize


def global_running_total(df: DataFrame, value: str, order: Column, alias: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to this one in ``order``, whose values are unique.

    Rows are sorted into ranges. Each range adds the total of those before it,
    which is one broadcast row per range.
    """
    placed = materialize(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(F.sum(value).alias("_total"))
    before = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn(alias, F.sum(value).over(inside)).join(F.broadcast(before), "_range")
    return summed.withColumn(alias, F.col(alias) + F.col("_before")).drop("_range", "_before")
