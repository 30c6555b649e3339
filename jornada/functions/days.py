"""Day arithmetic for validity bounds.

A version is valid on day ``d`` when ``dt_start <= d < dt_end`` with ``d`` read
as midnight.  Bounds may be dates or timestamps; for a bound ``t`` let
``floor(t)`` be its date and ``ceil(t)`` that date when ``t`` is exactly
midnight, else the next one.  Then:

* ``t <= d``  holds from ``ceil(t)``       (first day)
* ``t <  d``  holds from ``floor(t) + 1``  (first day)
* ``d <  t``  holds up to ``ceil(t) - 1``  (last day)
* ``d <= t``  holds up to ``floor(t)``     (last day)

These turn every range predicate against the calendar into a pair of day
numbers, so intervals can be joined and expanded without a range join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_day(c) -> Column:
    """The date of a bound."""
    return F.to_date(_col(c))


def ceil_day(c) -> Column:
    """The first day whose midnight is at or after the bound."""
    c = _col(c)
    d = F.to_date(c)
    return F.when(c.cast("timestamp_ntz") == d.cast("timestamp_ntz"), d).otherwise(
        F.date_add(d, 1)
    )


def first_day_on_or_after(c) -> Column:
    """First day ``d`` with ``c <= d``."""
    return ceil_day(c)


def first_day_after(c) -> Column:
    """First day ``d`` with ``c < d``."""
    return F.date_add(floor_day(c), 1)


def last_day_before(c) -> Column:
    """Last day ``d`` with ``d < c``."""
    return F.date_sub(ceil_day(c), 1)


def last_day_on_or_before(c) -> Column:
    """Last day ``d`` with ``d <= c``."""
    return floor_day(c)


def ts(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; dates are read as midnight.

    It is built from text: a Python datetime would be shifted by the session's time zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
