"""Enrichment operators: lookups with fallbacks and repairs from donor rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_donor(
    df: DataFrame,
    match: str,
    is_good,
    is_failed,
    donor_order,
    copy: Sequence[str],
    repaired_marks: dict,
) -> DataFrame:
    """Repair failed rows from a good row with the same ``match`` value.

    The donor per match value is the good row with the least ``donor_order``
    (an aggregate of one struct per value, so a value shared by many rows
    costs one partial aggregate, not a pairwise join).  Failed rows with a
    donor take its ``copy`` columns and the ``repaired_marks`` literals; good
    rows pass unchanged; all other rows are dropped.
    """
    good = df.where(is_good)
    donors = (
        good.where(F.col(match).isNotNull())
        .groupBy(F.col(match).alias("__m"))
        .agg(F.min(F.struct(donor_order.alias("__o"), *[F.col(c) for c in copy])).alias("__d"))
    )
    failed = df.where(is_failed).join(donors, F.col(match) == F.col("__m"), "inner")
    repaired = failed.select(
        *[
            F.col(f"__d.{c}").alias(c) if c in copy
            else (F.lit(repaired_marks[c]).alias(c) if c in repaired_marks else F.col(c))
            for c in df.columns
        ]
    )
    return good.unionByName(repaired)
