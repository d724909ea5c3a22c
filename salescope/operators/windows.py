"""Ordered window transforms over aggregated rows.

Every window here runs over rows that are already aggregated (one row per
month, per category and month, and so on), never over raw order lines, so a
window partition is bounded by the calendar times a dimension attribute.
Frames count rows, not calendar periods: missing months are not filled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import exact


def _window(order: Sequence[str], by: Sequence[str] | None):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(*order)


def running_total(
    df: DataFrame,
    values: Mapping[str, str],
    order: Sequence[str],
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out = running sum of src`` for each ``out: src`` in ``values``.

    The frame is every row up to and including the current one in ``order``
    within the ``by`` partition; nulls are skipped.
    """
    w = _window(order, by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(src).over(w) for out, src in values.items()})


def moving_average(
    df: DataFrame,
    value: str,
    out: str,
    order: Sequence[str],
    periods: int = 3,
    by: Sequence[str] | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Mean of the non-null ``value`` of this row and ``periods - 1`` before.

    Exact and rounded to 2 decimals, or truncated to a whole number with
    ``truncate``. The first rows use shorter frames.
    """
    w = _window(order, by).rowsBetween(-(periods - 1), Window.currentRow)
    s, n = F.sum(value).over(w), F.count(value).over(w)
    avg = exact.int_div(s, n) if truncate else exact.mean(s, n)
    return df.withColumn(out, avg)


def period_change(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    prev: str,
    change: str,
    pct: str,
    by: Sequence[str] | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Previous row's ``value``, the difference, and the percent change.

    'Previous' is the preceding row in ``order`` (within ``by``), not the
    preceding calendar period. The percent is exact to 2 decimals, or the
    legacy ``(change div previous) * 100`` with ``truncate``.
    """
    w = _window(order, by)
    out = df.withColumn(prev, F.lag(value).over(w))
    out = out.withColumn(change, F.col(value) - F.col(prev))
    p = exact.truncated_percent(change, prev) if truncate else exact.percent(change, prev)
    return out.withColumn(pct, p)
