"""Service-pack contract products: current assignments, type-2 history from
captures, resumable history runs, daily pack per community, chains and
status transitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jornada.config import DEFAULT, RunConfig
from jornada.functions.days import ts
from jornada.operators.graph import follow_links
from jornada.operators.history import closed_by_deletion, number_captures, replay_captures
from jornada.operators.temporal import day_range, expand_days
from jornada.sources.sinks import new_folder, read_if_stored, store_daily, store_table
from jornada.sources.tables import scan_current

PLATFORM_PACK = "platform_pack"
OPEN_DATE = dt.date(9999, 12, 31)
# Contracts of the pack assignment report end on this fixed cut-off date.
ASSIGNMENT_CUTOFF = dt.date(2026, 1, 31)
# Status priority when a community has several current packs on one day.
STATUS_PRIORITY = ("in_progress", "paused", "closed", "closed_planned")

TRACKED = [
    "community_company_id", "status", "pack_servicios", "date_start", "date_end",
    "successor_contract_id", "create_date", "rn",
]
HISTORY_COLUMNS = ["contract_id", *TRACKED, "valid_from", "valid_to"]


def instance_ids(spark: SparkSession, src: str) -> DataFrame:
    """Ids of companies with any version at the instance level (owners of pack contracts)."""
    return (
        scan_current(spark, src, "company_history")
        .where(F.col("hierarchy_level") == "instance")
        .select(F.col("id").alias("owner"))
        .distinct()
    )


def tracked_rows(spark: SparkSession, src: str, captures: DataFrame | None = None) -> DataFrame:
    """Platform-pack contracts of instance companies naming a community and a pack
    code, per capture, with the tracked columns and ``rn`` (newest first per
    community and start date at that capture, ties by contract id)."""
    cap = captures if captures is not None else scan_current(spark, src, "pack_captures")
    t = (
        cap.where(
            (F.col("pack_type") == PLATFORM_PACK)
            & F.col("community_company_id").isNotNull()
            & F.col("pack_code").isNotNull()
        )
        .join(instance_ids(spark, src), F.col("company_id") == F.col("owner"), "left_semi")
        .select(
            "captured_at", "contract_id", "community_company_id", "status",
            F.col("pack_code").alias("pack_servicios"), "date_start",
            F.coalesce(F.col("date_end"), F.lit(OPEN_DATE)).alias("date_end"),
            "successor_contract_id", "create_date",
        )
        .distinct()
    )
    w = Window.partitionBy("captured_at", "community_company_id", "date_start").orderBy(
        F.col("create_date").desc_nulls_last(), F.col("contract_id").desc()
    )
    return t.withColumn("rn", F.row_number().over(w))


def pack_assignments(spark: SparkSession, src: str, cutoff: dt.date = ASSIGNMENT_CUTOFF) -> DataFrame:
    """Current platform-pack contracts that end on the cut-off date (whole-table overwrite)."""
    cap = scan_current(spark, src, "pack_captures")
    latest = cap.agg(F.max("captured_at").alias("captured_at"))
    cur = cap.join(latest, "captured_at", "left_semi")
    t = tracked_rows(spark, src, cur).where(
        (F.col("date_end") == F.lit(cutoff)) & (F.col("date_start") < F.lit(cutoff))
    )
    out = t.select(
        "contract_id", "community_company_id", "status", "pack_servicios", "date_start", "date_end",
        "successor_contract_id", "create_date",
    )
    return store_table(spark, out, "pack_assignments")


def pack_history(spark: SparkSession, src: str) -> DataFrame:
    """Type-2 history of platform-pack contracts over every capture in time order.

    Changed contracts close their open version and open a new one at the
    capture; contracts missing from a capture are closed there and reopen if
    they return.
    """
    caps = number_captures(scan_current(spark, src, "pack_captures"))
    rows = tracked_rows(spark, src)
    return replay_captures(rows, caps, "contract_id", TRACKED).select(*HISTORY_COLUMNS)


def pack_history_stored(spark: SparkSession, src: str) -> DataFrame:
    """The history written to a fresh versioned folder, never over one being read."""
    h = pack_history(spark, src)
    path = new_folder(spark, "pack_history")
    h.write.parquet(path)
    return spark.read.schema(h.schema).parquet(path).select(*HISTORY_COLUMNS)


# ---- resumable runs over a stored history ----

LOG_SCHEMA = "applied_upto timestamp_ntz, path string, run string"


def _read_log(spark: SparkSession, store: str) -> DataFrame | None:
    return read_if_stored(spark, f"{store}/log", LOG_SCHEMA)


def stored_state(spark: SparkSession, store: str):
    """The last completely applied capture instant and the history folder written by
    that run, or ``(None, None)`` for an empty store.  Reads one row."""
    log = _read_log(spark, store)
    if log is None:
        return None, None
    last = log.orderBy(F.col("applied_upto").desc()).limit(1).collect()
    if not last:
        return None, None
    return last[0]["applied_upto"], last[0]["path"]


def apply_captures(
    spark: SparkSession, src: str, store: str, upto: dt.datetime | None = None,
    history_schema: str | None = None,
) -> DataFrame | None:
    """One run: apply the captures after the last applied one, up to ``upto``.

    The run reads the stored history, seeds the replay with its open versions
    as a capture at the last applied instant, writes the new history to a new
    folder and only then appends a log row naming it.  A run that stops before
    the log row leaves the previous state in force, so rerunning is safe;
    captures already applied are skipped.  Returns the stored history.
    """
    applied, path = stored_state(spark, store)
    caps_all = scan_current(spark, src, "pack_captures")
    pending = caps_all
    if applied is not None:
        pending = pending.where(F.col("captured_at") > ts(applied))
    if upto is not None:
        pending = pending.where(F.col("captured_at") <= ts(upto))
    newest = pending.agg(F.max("captured_at").alias("m")).collect()[0]["m"]
    if newest is None:
        return spark.read.parquet(path).select(*HISTORY_COLUMNS) if path else None

    rows = tracked_rows(spark, src, pending).withColumn("origin", F.lit(None).cast("timestamp_ntz"))
    instants = pending.select("captured_at")
    old = None
    if path is not None:
        old = spark.read.parquet(path).select(*HISTORY_COLUMNS)
        seed = old.where(F.col("valid_to").isNull()).select(
            ts(applied).alias("captured_at"), "contract_id", *TRACKED,
            F.col("valid_from").alias("origin"),
        )
        rows = rows.unionByName(seed)
        instants = instants.unionByName(spark.range(1).select(ts(applied).alias("captured_at")))
    caps = number_captures(instants)
    fresh = replay_captures(rows, caps, "contract_id", TRACKED, origin="origin").select(*HISTORY_COLUMNS)
    result = fresh if old is None else old.where(F.col("valid_to").isNotNull()).unionByName(fresh)

    run = f"{newest:%Y%m%dT%H%M%S}"
    out = f"{store}/versions/{run}-{new_folder(spark, 'x')[-12:]}"
    result.write.parquet(out)
    spark.createDataFrame([(newest, out, run)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{store}/log"
    )
    return spark.read.parquet(out).select(*HISTORY_COLUMNS)


def pack_history_resume(spark: SparkSession, src: str, store: str | None = None) -> DataFrame:
    """Build the stored history in yearly runs, each resuming from the last one.

    The result equals :func:`pack_history` whatever the number of runs.
    """
    store = store or new_folder(spark, "pack_history_store")
    bounds = scan_current(spark, src, "pack_captures").agg(
        F.min("captured_at").alias("lo"), F.max("captured_at").alias("hi")
    ).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], pack_history(spark, src).schema)
    out = None
    for year in range(bounds["lo"].year, bounds["hi"].year + 1):
        out = apply_captures(spark, src, store, dt.datetime(year, 12, 31, 23, 59, 59, 999999))
    return out


def pack_deleted_closures(spark: SparkSession, src: str, history: DataFrame | None = None) -> DataFrame:
    """History versions closed because the contract disappeared from a capture."""
    h = history if history is not None else pack_history(spark, src)
    return closed_by_deletion(h, "contract_id").select(
        "contract_id", "community_company_id", "status", "valid_from", "valid_to", "returned"
    )


def pack_history_backfill(spark: SparkSession, src: str, history: DataFrame | None = None) -> DataFrame:
    """Captured history plus hand-made versions for the time before capture began.

    The hand-made versions follow the backfill recipe: each current platform
    pack contract ending on the cut-off date is valid from its start date
    until its end date, but never past the first capture, as rank 1 with no
    successor.  They are cast to the history's shape and appended.
    """
    h = history if history is not None else pack_history(spark, src)
    first_capture = scan_current(spark, src, "pack_captures").agg(F.min("captured_at")).first()[0]
    if first_capture is None:
        return h.select(*HISTORY_COLUMNS)
    frozen = (
        pack_assignments(spark, src)
        .withColumn("fc", ts(first_capture))
        .select(
            "contract_id", "community_company_id", "status", "pack_servicios", "date_start", "date_end",
            F.lit(None).cast("bigint").alias("successor_contract_id"), "create_date",
            F.lit(1).cast("int").alias("rn"),
            F.col("date_start").cast("timestamp_ntz").alias("valid_from"),
            F.least(F.col("date_end").cast("timestamp_ntz"), F.col("fc")).alias("valid_to"),
        )
        .where(F.col("valid_from") < F.col("valid_to"))
    )
    return h.select(*HISTORY_COLUMNS).unionByName(frozen.select(*HISTORY_COLUMNS))


def _priority(status):
    expr = F.when(F.lit(False), F.lit(0))
    for i, s in enumerate(STATUS_PRIORITY, start=1):
        expr = expr.when(status == s, F.lit(i))
    return expr.otherwise(F.lit(len(STATUS_PRIORITY) + 1))


def pack_daily(
    spark: SparkSession, src: str, cfg: RunConfig = DEFAULT, history: DataFrame | None = None
) -> DataFrame:
    """Per day and community: the pack status and code of one current contract.

    Versions follow capture time: one captured after midnight applies from the
    next day.  Among a community's covering versions the status priority picks
    one, ties by the highest contract id; the pick is an aggregate (least
    struct), so it is combined map-side.
    """
    lo, hi = cfg.calendar_start, cfg.to_today
    h = history if history is not None else pack_history(spark, src)
    h = h.where((F.col("rn") == 1) & F.col("successor_contract_id").isNull()).withColumn(
        "__to", F.coalesce(F.col("valid_to"), ts(dt.datetime(9999, 12, 31)))
    )
    days = expand_days(
        day_range(h, lo, hi, start="valid_from", end="__to").select(
            "community_company_id", "status", "pack_servicios", "contract_id", "first_day", "last_day"
        )
    )
    best = days.groupBy("data", "community_company_id").agg(
        F.min(F.struct(_priority(F.col("status")).alias("p"), (-F.col("contract_id")).alias("c"),
                       "status", "pack_servicios")).alias("b")
    )
    return best.select(
        "data", "community_company_id",
        F.col("b.status").alias("pack_serveis_assignat_current_status"),
        F.col("b.pack_servicios").alias("pack_servicios"),
    )


def backfilled_pack_daily(
    spark: SparkSession, src: str, cfg: RunConfig = DEFAULT, history: DataFrame | None = None
) -> DataFrame:
    """The daily service packs, including the time before captures began."""
    return pack_daily(spark, src, cfg, pack_history_backfill(spark, src, history))


def pack_daily_stored(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return store_daily(spark, pack_daily(spark, src, cfg), "pack_daily", ["community_company_id"])


def contract_successor_chains(spark: SparkSession, src: str) -> DataFrame:
    """Each contract's final renewal, following successor links (cycles flagged)."""
    cap = scan_current(spark, src, "pack_captures")
    w = Window.partitionBy("contract_id")
    latest = (
        cap.select("contract_id", "captured_at", "successor_contract_id")
        .withColumn("__m", F.max("captured_at").over(w))
        .where(F.col("captured_at") == F.col("__m"))
        .groupBy("contract_id")
        .agg(F.max("successor_contract_id").alias("nxt"))
    )
    walked = follow_links(latest, "contract_id", "nxt")
    return walked.select(
        "contract_id", F.col("end_id").alias("final_contract_id"),
        F.col("depth").alias("chain_length"), "cyclic",
    )


def pack_status_changes(spark: SparkSession, src: str, history: DataFrame | None = None) -> DataFrame:
    """Per day, contracts moving from one status to another in the history."""
    h = history if history is not None else pack_history(spark, src)
    prev = h.select(
        F.col("contract_id").alias("__c"), F.col("valid_to").alias("__to"), F.col("status").alias("from_status")
    )
    pairs = h.join(
        prev, (F.col("contract_id") == F.col("__c")) & (F.col("valid_from") == F.col("__to"))
    ).where(~F.col("status").eqNullSafe(F.col("from_status")))
    return pairs.groupBy(
        F.to_date("valid_from").alias("data"), "from_status", F.col("status").alias("to_status")
    ).agg(F.count("*").alias("contracts"))


PACK_ASSIGNMENTS_SQL = """
WITH cur AS (SELECT DISTINCT * FROM pack_captures
             WHERE captured_at = (SELECT max(captured_at) FROM pack_captures))
SELECT contract_id, community_company_id, status, pack_code AS pack_servicios, date_start,
       coalesce(date_end, DATE '9999-12-31') AS date_end, successor_contract_id, create_date
FROM cur
WHERE pack_type = 'platform_pack' AND community_company_id IS NOT NULL AND pack_code IS NOT NULL
  AND company_id IN (SELECT id FROM company_history WHERE hierarchy_level = 'instance')
  AND coalesce(date_end, DATE '9999-12-31') = DATE '2026-01-31' AND date_start < DATE '2026-01-31'
"""
