"""The streaming jobs: lead arrivals, posted invoice totals, pack change events
and accounting-document usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jornada.functions.days import ts
from jornada.operators.history import number_captures, replay_captures
from jornada.plans import packs
from jornada.plans.usage import ASSET_STATES, BANK_STATES, TAX_STATES, TAX_TYPES
from jornada.sources.sinks import new_folder
from jornada.streaming.common import read_batches, run_until_caught_up, stream_table, write_batch


def _start(stream: DataFrame, sink, checkpoint: str, mode: str = "update"):
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


# ---- lead arrivals ----

FIRST_LEAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first", T.StructType([
        T.StructField("dt_start", T.TimestampNTZType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("create_date", T.TimestampNTZType()),
    ])),
    T.StructField("batch", T.LongType()),
])


def lead_arrivals_stream(
    spark: SparkSession, folder: str, work: str, pattern: str | None = "lead_history.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count leads seen for the first time, per place and day of creation.

    The state store keeps each lead's earliest version (least start; a late
    older version still wins); each batch emits the leads whose earliest
    version changed.  The result reduces the emitted rows per lead and counts.
    """
    src = stream_table(spark, folder, "lead_history", files_per_batch, pattern)
    firsts = src.groupBy("id").agg(
        F.min(F.struct("dt_start", "place_id", "create_date")).alias("first")
    )
    out = f"{work}/first_versions"
    _start(firsts, lambda df, b: write_batch(df, out, b), f"{work}/checkpoint")
    return lead_arrivals_result(spark, out)


def lead_arrivals_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, FIRST_LEAD)
    per = rows.groupBy("id").agg(F.min("first").alias("first"))
    return per.groupBy(
        F.col("first.place_id").alias("place_id"), F.to_date("first.create_date").alias("data")
    ).agg(F.count("*").alias("new_leads"))


def stream_lead_arrivals(spark: SparkSession, src: str, work: str | None = None) -> DataFrame:
    return lead_arrivals_stream(spark, src, work or new_folder(spark, "stream_lead_arrivals"))


# ---- posted invoice totals ----

LATEST_MOVE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("latest", T.StructType([
        T.StructField("dt_start", T.TimestampNTZType()),
        T.StructField("write_date", T.TimestampNTZType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("amount_untaxed", T.DecimalType(18, 2)),
    ])),
    T.StructField("batch", T.LongType()),
])


def posted_invoice_totals_stream(
    spark: SparkSession, folder: str, work: str, pattern: str | None = "account_moves.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each move's latest version and posted totals per company.

    The state store holds the latest version per move id (greatest start, then
    greatest write date); every batch upserts the ids it changed into the
    current-state table, so an older version arriving later never replaces a
    newer one.  Totals are read from the current state.
    """
    src = stream_table(spark, folder, "account_moves", files_per_batch, pattern)
    latest = src.groupBy("id").agg(
        F.max(F.struct("dt_start", "write_date", "company_id", "state", "amount_untaxed")).alias("latest")
    )
    out = f"{work}/current_state"
    _start(latest, lambda df, b: write_batch(df, out, b), f"{work}/checkpoint")
    return posted_totals_result(spark, out)


def posted_totals_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, LATEST_MOVE)
    cur = rows.groupBy("id").agg(F.max("latest").alias("v")).select("v.*")
    return cur.where(F.col("state") == "posted").groupBy("company_id").agg(
        F.coalesce(F.sum("amount_untaxed"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias(
            "posted_amount"
        ),
        F.count("*").alias("moves"),
    )


def stream_posted_invoice_totals(spark: SparkSession, src: str, work: str | None = None) -> DataFrame:
    return posted_invoice_totals_stream(spark, src, work or new_folder(spark, "stream_posted_invoice_totals"))


# ---- accounting document usage ----

USAGE_ROW = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("documents", T.LongType()),
    T.StructField("first_created", T.TimestampNTZType()),
    T.StructField("last_created", T.TimestampNTZType()),
    T.StructField("qualifying", T.LongType()),
    T.StructField("batch", T.LongType()),
])


def _qualifies():
    t, s = F.col("doc_type"), F.col("state")
    return (
        (t.isin(list(TAX_TYPES)) & s.isin(list(TAX_STATES)))
        | ((t == "asset") & s.isin(list(ASSET_STATES)))
        | ((t == "bank_statement") & s.isin(list(BANK_STATES)))
    )


def usage_first_seen_stream(
    spark: SparkSession, folder: str, work: str, pattern: str | None = "usage_documents.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per company and document type: counts and first and last creation times.

    A streaming aggregate: its state store holds the running figures and each
    batch emits the updated groups; the latest emission per group is final.
    """
    src = stream_table(spark, folder, "usage_documents", files_per_batch, pattern).where(
        F.col("company_id").isNotNull()
    )
    agg = src.groupBy("company_id", "doc_type").agg(
        F.count("*").alias("documents"),
        F.min("create_date").alias("first_created"),
        F.max("create_date").alias("last_created"),
        F.count_if(_qualifies()).alias("qualifying"),
    )
    out = f"{work}/groups"
    _start(agg, lambda df, b: write_batch(df, out, b), f"{work}/checkpoint")
    rows = read_batches(spark, out, USAGE_ROW)
    last = rows.groupBy("company_id", "doc_type").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["company_id", "doc_type", "batch"]).drop("batch")


def stream_usage_first_seen(spark: SparkSession, src: str, work: str | None = None) -> DataFrame:
    return usage_first_seen_stream(spark, src, work or new_folder(spark, "stream_usage_first_seen"))


# ---- pack change events ----

EVENT_SCHEMA = "captured_at timestamp_ntz, contract_id bigint, change string, run string"


def _events(fresh: DataFrame, instants: DataFrame) -> DataFrame:
    """Insert, update and delete events at the given capture instants from replayed versions."""
    inst = instants.select(F.col("captured_at").alias("__c"))
    starts = fresh.join(inst, F.col("valid_from") == F.col("__c"), "left_semi")
    ends = fresh.where(F.col("valid_to").isNotNull()).select(
        F.col("contract_id").alias("__k"), F.col("valid_to").alias("__t")
    )
    opened = starts.join(
        ends, (F.col("contract_id") == F.col("__k")) & (F.col("valid_from") == F.col("__t")), "left"
    ).select(
        F.col("valid_from").alias("captured_at"), "contract_id",
        F.when(F.col("__k").isNull(), "insert").otherwise("update").alias("change"),
    )
    began = fresh.select(F.col("contract_id").alias("__k"), F.col("valid_from").alias("__f"))
    closed = (
        fresh.where(F.col("valid_to").isNotNull())
        .join(inst, F.col("valid_to") == F.col("__c"), "left_semi")
        .join(began, (F.col("contract_id") == F.col("__k")) & (F.col("valid_to") == F.col("__f")), "left_anti")
        .select(F.col("valid_to").alias("captured_at"), "contract_id", F.lit("delete").alias("change"))
    )
    return opened.unionByName(closed)


def pack_changes_stream(
    spark: SparkSession, src: str, folder: str, work: str, pattern: str | None = "pack_captures.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Insert, update and delete events per contract from a stream of whole captures.

    Each batch holds one or more complete captures.  The open versions of the
    stored state seed a replay of the batch's captures (the same rules as the
    pack history); events are derived from the replayed versions, and the new
    state and the events are written under the batch's capture instant before
    a log row marks the batch applied.  Batches already applied are skipped.
    """
    state = f"{work}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        applied, path = packs.stored_state(spark, state)
        b = batch
        if applied is not None:
            b = b.where(F.col("captured_at") > ts(applied))
        newest = b.agg(F.max("captured_at")).first()[0]
        if newest is None:
            return
        rows = packs.tracked_rows(spark, src, b).withColumn("origin", F.lit(None).cast("timestamp_ntz"))
        instants = b.select("captured_at").distinct()
        old = None
        seed_instants = instants
        if path is not None:
            old = spark.read.parquet(path).select(*packs.HISTORY_COLUMNS)
            rows = rows.unionByName(
                old.where(F.col("valid_to").isNull()).select(
                    ts(applied).alias("captured_at"), "contract_id", *packs.TRACKED,
                    F.col("valid_from").alias("origin"),
                )
            )
            seed_instants = instants.unionByName(
                spark.range(1).select(ts(applied).alias("captured_at"))
            )
        fresh = replay_captures(rows, number_captures(seed_instants), "contract_id", packs.TRACKED,
                                origin="origin").select(*packs.HISTORY_COLUMNS)
        run = f"{newest:%Y%m%dT%H%M%S}"
        _events(fresh, instants).withColumn("run", F.lit(run)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("run").parquet(f"{work}/events")
        keep = fresh if old is None else old.where(F.col("valid_to").isNotNull()).unionByName(fresh)
        out = f"{state}/versions/{run}"
        keep.write.mode("overwrite").parquet(out)
        spark.createDataFrame([(newest, out, run)], packs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{state}/log"
        )

    stream = stream_table(spark, folder, "pack_captures", files_per_batch, pattern)
    _start(stream, apply, f"{work}/checkpoint", mode="append")
    log = read_batches(spark, f"{state}/log", packs.LOG_SCHEMA).select("run").distinct()
    ev = read_batches(spark, f"{work}/events", EVENT_SCHEMA)
    return ev.join(log, "run", "left_semi").select("captured_at", "contract_id", "change").distinct()


def stream_pack_changes(spark: SparkSession, src: str, work: str | None = None) -> DataFrame:
    return pack_changes_stream(spark, src, src, work or new_folder(spark, "stream_pack_changes"))
