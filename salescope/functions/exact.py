"""Exact integer and decimal arithmetic for ratios, percents and means.

Money, counts and quantities are whole numbers. Ratios of them are computed
without floating point: the quotient is formed in integer arithmetic and
rounded half away from zero, so ``201 / 200`` is ``1.01`` and ``-1 / 8`` is
``-0.13`` whatever the engine. A zero or null divisor yields null.

Two families are provided:

* ``ratio`` / ``percent`` / ``mean`` give exact rounded decimals.
* ``int_div`` / ``truncated_percent`` reproduce the legacy reports, which
  divided integers first and so truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
MONEY = "decimal(21,2)"
SHARE = "decimal(10,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(n: Column, d: Column) -> Column:
    """Spark's integral division ``n div d``, which truncates toward zero."""
    return F.call_function("div", n, d)


def ratio(numerator, denominator, digits: int = 2, out_type: str = MONEY) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits``.

    Both operands are whole numbers. The quotient in units of ``10**-digits``
    is ``(2 * 10**digits * |n| + |d|) div (2 * |d|)``, signed afterwards. It is
    exact for any operands that fit ``decimal(38,0)``.
    """
    n = _col(numerator).cast(WIDE)
    d = F.nullif(_col(denominator).cast(WIDE), F.lit(0).cast(WIDE))
    scale = 10**digits
    a = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast(WIDE)
    b = (F.abs(d) * F.lit(2)).cast(WIDE)
    # a - a % b is a multiple of b, so the decimal quotient is an exact integer
    # (no 64-bit limit as with ``div``).
    units = ((a - a % b) / b).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return (signed.cast(WIDE) / F.lit(scale)).try_cast(out_type)  # null beyond what out_type holds


def percent(part, whole, out_type: str = MONEY) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 decimals."""
    return ratio(_col(part).cast(WIDE) * F.lit(100), whole, 2, out_type)


def mean(total, count, out_type: str = MONEY) -> Column:
    """Mean from a sum and a count of non-null values, rounded to 2 decimals."""
    return ratio(total, count, 2, out_type)


def int_div(numerator, denominator) -> Column:
    """``numerator div denominator`` as bigint: truncates toward zero, null on 0."""
    n = _col(numerator).cast("bigint")
    d = F.nullif(_col(denominator).cast("bigint"), F.lit(0).cast("bigint"))
    return _div(n, d).cast("bigint")


def truncated_percent(part, whole) -> Column:
    """Legacy percent: ``(part div whole) * 100``, so only multiples of 100."""
    return int_div(part, whole) * F.lit(100)


def truncated_percent_of_scaled(part, whole) -> Column:
    """Legacy whole-number percent: ``(part * 100) div whole``."""
    return int_div(_col(part).cast("bigint") * F.lit(100), whole)
