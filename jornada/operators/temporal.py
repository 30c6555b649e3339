"""Temporal operators over versioned tables.

A versioned row carries a validity interval.  Rather than range-joining each
row to a calendar (which Catalyst plans as a Cartesian product or a nested
loop), every interval is first turned into an inclusive day range
``[first_day, last_day]`` clipped to the requested days.  Intervals can then
be intersected with an ordinary equi-join on the entity key and expanded with
``explode(sequence(...))``, which stays inside whole-stage codegen and
partitions naturally.  Expansion is done as late as possible: after filters
and after joins that shrink the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jornada.functions.days import (
    first_day_after,
    first_day_on_or_after,
    last_day_before,
    last_day_on_or_before,
)

FIRST = "first_day"
LAST = "last_day"
DAY = "data"

#: Days in a span by which versions are dealt out before they are expanded.
SPAN_DAYS = 4
#: Days that one number holds as bits.
BITS = 60


def day_range(
    df: DataFrame,
    lo: dt.date,
    hi: dt.date,
    start: str = "dt_start",
    end: str | None = "dt_end",
    end_inclusive: bool = False,
    start_exclusive: bool = False,
    first: str = FIRST,
    last: str = LAST,
) -> DataFrame:
    """Add the inclusive day range on which a row is valid, clipped to ``lo..hi``.

    Valid on ``d`` means ``start <= d < end`` (or ``<= end`` when
    ``end_inclusive``; ``start < d`` when ``start_exclusive``), with ``d`` read
    as midnight.  ``end=None`` means no upper bound.  Rows with a NULL bound or
    an empty clipped range are dropped, since ``greatest``/``least`` would skip
    NULLs and ``sequence`` would count backwards.
    """
    s = F.col(start)
    f = first_day_after(s) if start_exclusive else first_day_on_or_after(s)
    cond = s.isNotNull()
    if end is None:
        lst = F.lit(hi)
    else:
        e = F.col(end)
        lst = last_day_on_or_before(e) if end_inclusive else last_day_before(e)
        cond = cond & e.isNotNull()
        lst = F.least(lst, F.lit(hi))
    out = df.where(cond).withColumn(first, F.greatest(f, F.lit(lo))).withColumn(last, lst)
    return out.where(F.col(first) <= F.col(last))


def expand_days(
    df: DataFrame, first: str = FIRST, last: str = LAST, out: str = DAY, keep_range: bool = False
) -> DataFrame:
    """One row per day of each row's inclusive ``[first, last]`` range.

    The planner takes the result to be as small as the ranges and would send it
    whole to every task of a join, by way of the driver.  So the rows ask for a
    merge join, which a side that is marked for broadcasting still overrides.
    """
    res = df.withColumn(out, F.explode(F.sequence(F.col(first), F.col(last)))).hint("merge")
    return res if keep_range else res.drop(first, last)


def deal_by_days(df: DataFrame, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Deal ranges out by the days they cover, ready to be expanded and written by day.

    Each range is cut into spans of a few days, and the rows of a span go to the
    same tasks (more of them if there are many).  So a row moves once for each
    span, not once for each day, and a task writes the files of few days.
    """
    span = lambda day: F.floor(F.unix_date(day) / SPAN_DAYS).cast("int")
    dealt = df.withColumn("__span", F.explode(F.sequence(span(first), span(last)))).hint("rebalance", F.col("__span"))
    begin = F.date_from_unix_date(F.col("__span") * SPAN_DAYS)
    return dealt.withColumns({
        first: F.greatest(F.col(first), begin), last: F.least(F.col(last), F.date_add(begin, SPAN_DAYS - 1)),
    }).drop("__span")


def days_as_bits(df: DataFrame, lo: dt.date, keys: Sequence[str], flags: dict[str, Column]) -> DataFrame:
    """The days from ``lo`` on which each key has a range, and those on which a flag holds, as bits.

    One row per key and ``BITS`` days (``block``), with the days in ``valid`` and in
    a column per flag.  Overlapping ranges of a key are merged without a row per day.
    """
    at, to = F.datediff(FIRST, F.lit(lo)), F.datediff(LAST, F.lit(lo))
    block = lambda day: F.floor(day / BITS).cast("int")
    cut = df.withColumn("block", F.explode(F.sequence(block(at), block(to))))
    start = F.greatest(at - F.col("block") * BITS, F.lit(0))
    end = F.least(to - F.col("block") * BITS, F.lit(BITS - 1))
    power = lambda n: F.call_function("shiftleft", F.lit(1).cast("bigint"), n)
    marked = cut.withColumn("valid", power(end + 1) - power(start))
    return marked.groupBy(*keys, "block").agg(
        F.bit_or("valid").alias("valid"), *(F.bit_or(F.when(c, F.col("valid")).otherwise(0)).alias(name) for name, c in flags.items())
    )


def expand_bits(df: DataFrame, lo: dt.date, flags: Sequence[str], out: str = DAY) -> DataFrame:
    """One row per key and valid day from what ``days_as_bits`` gives, each flag true or false."""
    days = df.withColumn("__bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1)))).where(F.getbit("valid", F.col("__bit")) == 1)
    return days.withColumns({
        out: F.date_add(F.lit(lo), F.col("block") * BITS + F.col("__bit")), **{c: F.getbit(c, F.col("__bit")) == 1 for c in flags},
    }).drop("block", "valid", "__bit").hint("merge")


def expand_daily(
    df: DataFrame,
    lo: dt.date,
    hi: dt.date,
    start: str = "dt_start",
    end: str | None = "dt_end",
    end_inclusive: bool = False,
    out: str = DAY,
) -> DataFrame:
    """Range join to the calendar ``lo..hi``: a row per day on which a row is valid."""
    return expand_days(day_range(df, lo, hi, start, end, end_inclusive), out=out)


def intersect_ranges(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    how: str = "inner",
    left_range: tuple[str, str] = (FIRST, LAST),
    right_range: tuple[str, str] = ("r_first_day", "r_last_day"),
    out: tuple[str, str] = (FIRST, LAST),
) -> DataFrame:
    """Point-in-time join of two day-ranged inputs.

    Joins on the equality condition ``on`` plus range overlap and keeps the
    intersection as the new range, so the result can be expanded once instead
    of expanding both inputs first.  Overlapping versions multiply rows, as a
    join on each day would.
    """
    lf, ll = left_range
    rf, rl = right_range
    cond = on & (F.col(lf) <= F.col(rl)) & (F.col(rf) <= F.col(ll))
    joined = left.join(right, cond, how)
    return (
        joined.withColumn("__f", F.greatest(F.col(lf), F.col(rf)))
        .withColumn("__l", F.least(F.col(ll), F.col(rl)))
        .drop(lf, ll, rf, rl)
        .withColumnRenamed("__f", out[0])
        .withColumnRenamed("__l", out[1])
    )


def rename_range(df: DataFrame, prefix: str = "r_") -> DataFrame:
    return df.withColumnRenamed(FIRST, prefix + FIRST).withColumnRenamed(LAST, prefix + LAST)


def active_since(
    events: DataFrame,
    keys: Sequence[str],
    first_col: str,
    lo: dt.date,
    hi: dt.date,
    out: str = DAY,
) -> DataFrame:
    """Once an event is seen for a key, the key is on every later day.

    ``first_col`` is the first day on which each event holds.  The events are
    reduced to one earliest day per key (a partial aggregate before the
    shuffle), then expanded to ``lo..hi``; this replaces the theta join of
    every event against every later day.
    """
    firsts = events.groupBy(*keys).agg(F.min(first_col).alias(FIRST))
    ranged = firsts.withColumn(FIRST, F.greatest(F.col(FIRST), F.lit(lo))).withColumn(
        LAST, F.lit(hi)
    ).where(F.col(FIRST) <= F.col(LAST))
    return expand_days(ranged, out=out)


def fill_empty_days(
    daily: DataFrame, calendar: DataFrame, key_cols: Sequence[str], day: str = DAY
) -> DataFrame:
    """Give every calendar day without any row one row whose keys are NULL.

    This is what a calendar left join produces; the calendar is bounded by the
    span of days, so the anti join against it stays small.
    """
    missing = calendar.select(day).join(daily.select(day).distinct(), day, "left_anti")
    pads = missing
    for k, t in key_cols:
        pads = pads.withColumn(k, F.lit(None).cast(t))
    return daily.unionByName(pads, allowMissingColumns=True)
