"""Helpers that several text operators share: stored intermediates and bounded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import run_folder

BROADCAST_BYTES = 48 << 20
BATCH_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables.

    Texts can be long, so Python workers get at most ``BATCH_ROWS`` of them at once,
    unless the session asks for another number than Spark's default.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows) == "10000":
        spark.conf.set(rows, BATCH_ROWS)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage of a result that is used more than once. The files are
    compressed and every executor can read them, so the loss of an executor
    costs no recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df``, marked for broadcast if its counted rows fit in 48 MiB at ``row_bytes`` each.

    ``df`` should be stored: it is counted here. Above the bound the join stays
    a shuffle join, with the same result.
    """
    limit = BROADCAST_BYTES // row_bytes
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def keep_only(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id has ``kept`` set in ``decisions``.

    The ids to drop are broadcast where they fit; texts are only shuffled
    beyond that.
    """
    decided = store(decisions.select(id_col, "kept"), "decisions")
    dropped = decided.filter("not coalesce(kept, false)").select(id_col)
    return docs.join(small_side(dropped, 16), id_col, "left_anti").select(docs.columns)


def frequent_values(df: DataFrame, column: str, most: int) -> DataFrame:
    """(value, count) of up to ``most`` values that may be frequent; counts are never too low.

    A value held by more than one in ``4 * most`` rows is always known to the
    summaries behind this. They are of bounded size, one for each task, and
    merge in two levels, so that no task reads all of them. Nulls do not count.
    """
    tracked = 4 * most + 4
    # Empty summaries cannot be merged: a null makes sure that there is a row, and one partition that it is met.
    null = df.sparkSession.range(1).select(F.lit(None).cast(df.schema[column].dataType).alias(column))
    parts = df.select(column).unionByName(null).groupBy(F.expr("spark_partition_id() % 256").alias("part"))
    parts = parts.agg(F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("summary"))
    top = parts.repartition(1).agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    return top.select(F.expr(f"inline(approx_top_k_estimate(summary, {most + 1}))")).toDF("value", "count").filter("value is not null")
