"""Part-to-whole shares and comparisons with an average."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import exact
from salescope.functions.rules import versus_average_label


def group_total(value: str, within: Sequence[str] | None = None) -> Column:
    """Sum of ``value`` over the rows sharing ``within`` (all rows if empty).

    Meant for aggregated rows keyed by dimension attributes (categories,
    countries, segments), whose number is bounded by the dimensions and not
    by the order lines.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return F.sum(value).over(w)


def share_of(
    df: DataFrame,
    value: str,
    out: str,
    within: Sequence[str] | None = None,
    out_type: str = exact.SHARE,
    legacy: str | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` as a percent of its total within ``within``.

    Exact, rounded half away from zero to 2 decimals. ``legacy`` reproduces
    the old integer forms: ``"divide_first"`` is ``(value div total) * 100``;
    ``"scale_first"`` is ``(value * 100) div total``.
    """
    total = group_total(value, within)
    if legacy == "divide_first":
        pct = exact.truncated_percent(value, total)
    elif legacy == "scale_first":
        pct = exact.truncated_percent_of_scaled(value, total)
    else:
        pct = exact.percent(value, total, out_type)
    return df.withColumn(out, pct)


def versus_global_average(
    df: DataFrame,
    value: str,
    avg_col: str,
    diff_col: str,
    label_col: str,
    truncate: bool = False,
    population: DataFrame | None = None,
) -> DataFrame:
    """Compare each row's ``value`` with the mean of ``value`` over all rows.

    The mean is one scalar subquery (a sum and a count), evaluated once and
    shared by every task, instead of an unpartitioned window that would send
    every row to one task. It is rounded to 2 decimals (or truncated with
    ``truncate``) before the difference and the label are computed.
    ``population`` is the row set to average over when it is cheaper to
    compute than ``df`` (same rows, fewer joins).
    """
    stats = (df if population is None else population).agg(F.sum(value).alias("s"), F.count(value).alias("n"))
    avg_expr = exact.int_div("s", "n") if truncate else exact.mean("s", "n")
    avg = stats.select(avg_expr.alias("a")).scalar()
    out = df.withColumn(avg_col, avg)
    if truncate:
        out = out.withColumn(diff_col, F.col(value) - F.col(avg_col))
    else:
        out = out.withColumn(diff_col, (F.col(value).cast(exact.MONEY) - F.col(avg_col)).cast(exact.MONEY))
    return out.withColumn(label_col, versus_average_label(value, avg_col))


def versus_group_average(
    df: DataFrame,
    value: str,
    by: str,
    avg_col: str,
    diff_col: str,
    label_col: str,
    truncate: bool = False,
) -> DataFrame:
    """Compare ``value`` with the mean of ``value`` among rows sharing ``by``.

    Group sums and counts are joined back null-safely, so a null group is a
    group of its own. Exact mode labels by comparing ``value * count`` with
    the group sum, so no rounding can flip a label; the mean and difference
    are shown rounded to 2 decimals.
    """
    stats = df.groupBy(by).agg(F.sum(value).alias("_gs"), F.count(value).alias("_gn"))
    joined = df.join(stats.withColumnRenamed(by, "_g"), df[by].eqNullSafe(F.col("_g")), "left").drop("_g")
    v = F.col(value)
    if truncate:
        avg = exact.int_div("_gs", "_gn")
        out = joined.withColumn(avg_col, avg).withColumn(diff_col, v - F.col(avg_col))
        out = out.withColumn(label_col, versus_average_label(value, avg_col))
    else:
        scaled = v.cast(exact.WIDE) * F.col("_gn").cast(exact.WIDE)
        out = joined.withColumn(avg_col, exact.mean("_gs", "_gn"))
        out = out.withColumn(diff_col, exact.ratio(scaled - F.col("_gs").cast(exact.WIDE), "_gn"))
        out = out.withColumn(label_col, versus_average_label(scaled, F.col("_gs").cast(exact.WIDE)))
    return out.drop("_gs", "_gn")
