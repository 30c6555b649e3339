"""Approximate distinct counts from one sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str, lg_k: int = 14) -> DataFrame:
    """Distinct ``value`` count per group, estimated by a HyperLogLog sketch of ``2 ** lg_k`` slots.

    The standard error is about 0.65% with 14.  A sketch of few values keeps a
    list of them, so small counts are right after rounding.  Sketches merge
    before the shuffle, so a group holding a large share of the rows ships one
    sketch per task rather than its values.
    """
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias(out))
