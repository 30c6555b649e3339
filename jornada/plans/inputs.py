"""Shared inputs of the products: companies, partners and presence sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.functions.names import clean_name
from jornada.operators.temporal import day_range, expand_days
from jornada.sources.tables import scan_current, scan_history


def company_ranges(spark: SparkSession, src: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Company versions with the day range ``first_day..last_day`` they are valid on."""
    return day_range(scan_history(spark, src, "company_history", lo, hi), lo, hi)


def clean_at_level(df: DataFrame, level: str) -> DataFrame:
    return df.where((F.col("hierarchy_level") == level) & clean_name("name"))


def present_communities(
    spark: SparkSession, src: str, lo: dt.date, hi: dt.date, extra=("parent_id",)
) -> DataFrame:
    """Rows ``(data, id, *extra)`` for each clean community version valid each day.

    A bag: repeated and overlapping versions repeat rows.
    """
    c = clean_at_level(company_ranges(spark, src, lo, hi), "community")
    return expand_days(c.select("id", *extra, "first_day", "last_day"))


def collapsed_postcodes(spark: SparkSession, src: str) -> DataFrame:
    """The postcode lookup reduced to one row per ``cp``.

    Each name column takes its own maximum in binary order, so one result can
    mix rows of the same postcode.  The lookup is a fixed reference table of a
    few thousand postcodes, so the result is broadcast to the joins that use it.
    """
    pc = scan_current(spark, src, "postcodes")
    return F.broadcast(
        pc.groupBy("cp").agg(
            F.max("name_ccaa").alias("name_ccaa"),
            F.max("name_provincia").alias("name_provincia"),
            F.max("name_comarca").alias("name_comarca"),
            F.max("name_municipi").alias("name_municipi"),
        )
    )
