"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.sources.sinks import new_folder

#: Rows of ids up to this number (16 to 50 MB) are sent to every task; more are joined by a shuffle.
SENT_ROWS = 1_000_000


#: Whole texts reach Python in batches of this many bytes.
BATCH_BYTES = 1 << 22
_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Bounds the session's Arrow batches by size, unless it has a bound of its own.

    Spark bounds them by rows alone, and ten thousand long texts can fill a worker's memory.
    """
    if spark.conf.get(_BATCHES, None) is None:
        spark.conf.set(_BATCHES, str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the session's shared folder and reads it back.

    Later steps then start from files that every executor can read, and plan
    with the table's true size.  The folder stays until the session's shared
    folder is cleared.
    """
    bound_batches(df.sparkSession)
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent(df: DataFrame, rows: int) -> DataFrame:
    """A table of ids for a join, of ``rows`` rows at most; small enough ones go to every task."""
    return F.broadcast(df) if rows <= SENT_ROWS else df
