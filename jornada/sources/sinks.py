"""Sinks: whole-table overwrite, day replacement, views, and the output root.

Stored daily tables are partitioned by day, so replacing the days of a
refresh touches only those directories (dynamic partition overwrite), and
sorted by entity within each file, so a day-and-entity lookup reads few row
groups.  They repeat much from day to day, so they are compressed with zstd.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How many independent tables are written at the same time.
WRITES_AT_ONCE = 4


def output_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session.

    Taken from ``spark.checkpoint.dir``, which a cluster points at shared
    storage.  Only when it is unset (a local session) a fresh local folder is
    made and registered as the checkpoint folder; on a cluster, whose machines
    would not see each other's files, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="jornada-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def session_folder(spark: SparkSession, name: str) -> str:
    """A folder for one stored table, unique to this application."""
    app = spark.sparkContext.applicationId
    return f"{output_root(spark)}/jornada/{app}/{name}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier call has used, for state that must not be overwritten."""
    return f"{session_folder(spark, name)}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> None:
    """Rebuild a table whole."""
    df.write.mode("overwrite").parquet(path)


def write_together(spark: SparkSession, writes: Iterable[Callable[[], None]]) -> None:
    """Write tables that don't need each other, a few at a time.

    While one table is planned, ends with its last tasks or has its files moved into
    place, the others keep the cluster busy.  The first failure is raised here, and
    tables that were not begun by then are left out.
    """
    pool = ThreadPoolExecutor(WRITES_AT_ONCE)
    try:
        for written in as_completed([pool.submit(inheritable_thread_target(spark)(write)) for write in writes]):
            written.result()
    finally:
        pool.shutdown(cancel_futures=True)


def clustered(df: DataFrame, day: str, keys: Sequence[str], dealt: bool = False) -> DataFrame:
    """Lay rows out by day, sorted by day and entity within each file.

    Rows are dealt out by day.  Adaptive execution then splits days that are
    large and joins small ones, by their measured size, so a large day is written
    by several tasks and a small one makes one file.  Rows that are ``dealt``
    out by their days already stay where they are.
    """
    return (df if dealt else df.hint("rebalance", F.col(day))).sortWithinPartitions(day, *keys)


def _written_days(day: str, lo: dt.date, hi: dt.date) -> list[Column]:
    """Aggregates that mark each day of ``lo..hi`` that has a row, 62 days in a number."""
    at = F.datediff(F.col(day), F.lit(lo))
    known = at.between(0, (hi - lo).days)
    one = F.lit(1).cast("bigint")
    return [
        F.bit_or(F.when(known & (F.floor(at / 62) == i), F.call_function("shiftleft", one, at % 62)).otherwise(0)).alias(f"days_{i}")
        for i in range((hi - lo).days // 62 + 1)
    ]


def replace_days(
    df: DataFrame, path: str, day: str = "data", keys: Sequence[str] = (), days: tuple[dt.date, dt.date] | None = None,
    dealt: bool = False,
) -> None:
    """Replace every stored row of each day present in ``df``; keep other days.

    Dynamic partition overwrite is set on the write itself, so a static
    overwrite (which would erase all other days) can never happen.  ``days`` are
    the first and last day that ``df`` speaks for: days among them without a row
    lose their stored rows too.  Which days had rows is observed while writing, so
    ``df`` is computed once.  A run that stops halfway is simply run again.
    ``dealt`` says that the rows are dealt out by their days (``deal_by_days``).
    """
    spark, seen = df.sparkSession, Observation()
    before = stored_days(spark, path, day, *days) if days else []
    written = df.observe(seen, *_written_days(day, *days)) if before else df
    (
        clustered(written, day, keys, dealt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(day)
        .parquet(path)
    )
    if before:
        marks = [seen.get[f"days_{i}"] or 0 for i in range((days[1] - days[0]).days // 62 + 1)]
        for d in before:
            at = (d - days[0]).days
            if not marks[at // 62] >> at % 62 & 1:
                df.drop(day).limit(0).write.mode("overwrite").parquet(f"{path}/{day}={d.isoformat()}")


def stored_days(spark: SparkSession, path: str, day: str, lo: dt.date, hi: dt.date) -> list[dt.date]:
    """The days of ``lo..hi`` of which a table, if there is one yet, has rows."""
    table = read_if_stored(spark, path)
    if table is None:
        return []
    return [r[0] for r in table.where(F.col(day).between(F.lit(lo), F.lit(hi))).select(day).distinct().collect()]


def read_if_stored(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """A stored table, or None if nothing has been written there; any other fault is an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def correct_days(spark: SparkSession, path: str, affected: DataFrame, fresh: DataFrame, keys: Sequence[str], day: str = "data") -> DataFrame:
    """Bring the stored rows of some days and keys up to date, however old they are.

    ``affected`` holds the days and keys that may have changed, ``fresh`` their
    recomputed rows; an affected one without a fresh row loses its stored row.
    Only days on which a row really differs are written, whole, with their other
    rows as stored.  Returns one row for each difference: the day and keys, and
    the structs ``old`` and ``new``, null where there is no row.  All is staged
    before the table is touched, and what is up to date makes no change, so a run
    that was stopped is simply run again.
    """
    table = spark.read.parquet(path)
    table = table.select(day, *keys, *(c for c in table.columns if c != day and c not in keys))
    on, values = [day, *keys], [c for c in table.columns if c != day and c not in keys]
    affected = affected.select(on).distinct()
    row = lambda df, name: df.select(*on, F.struct(*values).alias(name))
    old, new = row(table, "old").join(affected, on, "left_semi"), row(fresh, "new").join(affected, on, "left_semi")
    changes = store_table(spark, old.join(new, on, "full").where(~F.col("old").eqNullSafe(F.col("new"))), "changes")
    days = changes.select(day).distinct()
    kept = table.join(days, day, "left_semi").join(changes.select(on), on, "left_anti")
    changed = changes.where("new IS NOT NULL").select(*on, "new.*")
    span = changes.agg(F.min(day), F.max(day)).first()
    if span[0] is not None:
        patched = store_table(spark, kept.unionByName(changed), "patched_days")
        emptied = days.join(patched.select(day).distinct(), day, "left_anti").collect()
        replace_days(patched, path, day, keys)
        for d in emptied:
            patched.drop(day).limit(0).write.mode("overwrite").parquet(f"{path}/{day}={d[0].isoformat()}")
    return changes


def read_days(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a day-partitioned table back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def store_daily(
    spark: SparkSession, df: DataFrame, name: str, keys: Sequence[str] = (), path: str | None = None, dealt: bool = False
) -> DataFrame:
    """Write a daily product partitioned by day and return the stored table.

    Without a ``path`` each call gets a folder of its own, so it neither holds
    another run's days nor takes away files that an earlier result still reads.
    """
    path = path or new_folder(spark, name)
    replace_days(df, path, "data", keys, dealt=dealt)
    return read_days(spark, path, df)


def store_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite a whole table, by default a new one, and return the stored table."""
    path = path or new_folder(spark, name)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose an unstored result under a name; readers query it by that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
