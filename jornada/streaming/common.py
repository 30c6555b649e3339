"""Stream sources and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jornada.sources.schemas import schema_of
from jornada.sources.sinks import read_if_stored


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """A file stream over the Parquet files of one table in ``folder``.

    ``pattern`` names the table in a folder of several tables: a single file, or
    a folder of files.  Without it, every file of ``folder`` belongs to the table.
    """
    r = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    # In braces the name is a pattern, which may match a file; a plain path has to be a folder.
    return r.parquet(folder if pattern is None else f"{folder.rstrip('/')}/{{{pattern}}}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under its own ``batch`` partition, replacing a previous attempt."""
    from pyspark.sql import functions as F

    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All that the micro-batches have written, which is nothing before the first row has arrived."""
    rows = read_if_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to consume everything present at its start."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
