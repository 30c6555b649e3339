"""Bounded samples of labelled documents, and the rows held out from learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000


def remainder(folds: int) -> Column:
    """The fold of a ``doc_id``: CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents at most, none of the held-out fold.

    The rows are picked by a hash of their id, so runs agree.  Documents
    labelled both ways are left out, and equal texts count once.  The result is
    checkpointed.
    """
    known = labels.where(F.col(label).isNotNull() & (remainder(folds) != held_out)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    share = min(1.0, rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample has a bounded size, so its ids can go to every task.
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(known), "doc_id")
    return sample.select("text", F.col("label").cast("int")).dropDuplicates().checkpoint()
