"""Calendar helpers with the semantics the sales reports rely on.

Spark has several similarly named date functions that answer differently;
these helpers pin the meaning used throughout the library:

* month and weekday names are full English names ('September', 'Sunday');
* weekday numbers run 1 (Sunday) to 7 (Saturday);
* month and year differences count calendar boundaries crossed, so
  31 January to 1 February is one month, and an age ignores the birthday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year(d) -> Column:
    return F.year(_col(d))


def month(d) -> Column:
    return F.month(_col(d))


def month_name(d) -> Column:
    """Full English month name of a date."""
    return F.date_format(_col(d), "MMMM")


def month_name_of(year_col, month_col) -> Column:
    """Full English month name for a (year, month) pair."""
    return F.date_format(F.make_date(_col(year_col), _col(month_col), F.lit(1)), "MMMM")


def weekday_number(d) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(d))


def weekday_name(d) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(_col(d), "EEEE")


# 2023-01-01 fell on a Sunday; adding (weekday_number - 1) days names any weekday.
_A_SUNDAY = "2023-01-01"


def weekday_name_of(number) -> Column:
    """Full English weekday name for a weekday number (1 = Sunday)."""
    return F.date_format(F.date_add(F.to_date(F.lit(_A_SUNDAY)), _col(number) - 1), "EEEE")


def month_diff(start, end) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 12 * years + months."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def year_diff(start, end) -> Column:
    """Year boundaries crossed from ``start`` to ``end``."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def month_start(d) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(_col(d), "month")


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The reference date of a run: a fixed date, or today's UTC date.

    Resolving it once on the driver keeps one date for every report of a run,
    even when the run spans midnight.
    """
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """``resolve_as_of`` as a date literal column."""
    return F.lit(resolve_as_of(as_of))
