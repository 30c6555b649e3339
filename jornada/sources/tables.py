"""Readers for the source tables and the calendar spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.functions.days import ts
from jornada.sources.schemas import schema_of

# Open versions carry this end bound; "current" rows are the ones that end here.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def scan_current(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    return spark.read.schema(schema_of(name)).parquet(table_path(source_dir, name))


def scan_history(
    spark: SparkSession, source_dir: str, name: str, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Read the row versions that can touch the days ``lo..hi``.

    Keeps ``dt_start <= hi`` and ``dt_end >= lo`` (dates read as midnight), so
    the version that ends exactly at midnight of ``lo`` stays for inclusive-end
    joins.  Both predicates are pushed to the Parquet reader.
    """
    df = scan_current(spark, source_dir, name)
    return df.where(in_range(lo, hi))


def in_range(lo: dt.date, hi: dt.date, start: str = "dt_start", end: str = "dt_end") -> Column:
    lo_ts = dt.datetime.combine(lo, dt.time())
    hi_ts = dt.datetime.combine(hi, dt.time())
    return (F.col(start) <= ts(hi_ts)) & (
        F.col(end) >= ts(lo_ts)
    )


def current_rows(df: DataFrame, end: str = "dt_end") -> DataFrame:
    """Rows whose version is still open (end bound at the far-future sentinel)."""
    return df.where(F.col(end) == ts(OPEN_END))


def calendar_spine(spark: SparkSession, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per day ``lo..hi`` with the weekday (ISO 1-7) and six period flags.

    The calendar has one row per day, so its size is bounded by the span of
    days, never by the data.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("data")
    )
    d = F.col("data")
    return days.select(
        d,
        F.weekday(d).cast("int").__add__(1).alias("dia_setmana"),
        (F.dayofmonth(d) == 1).alias("es_primer_dia_mes"),
        (d == F.last_day(d)).alias("es_ultim_dia_mes"),
        (d == F.trunc(d, "quarter")).alias("es_primer_dia_trimestre"),
        (d == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)).alias(
            "es_ultim_dia_trimestre"
        ),
        ((F.month(d) == 1) & (F.dayofmonth(d) == 1)).alias("es_primer_dia_any"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("es_ultim_dia_any"),
    )
