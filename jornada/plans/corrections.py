"""Corrections of stored daily products after late changes to their sources.

The nightly refresh replaces the last few days.  Rows that arrive late can
belong to any day.  Here the late rows themselves tell which days and companies
they touch; only those are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.config import DEFAULT, RunConfig
from jornada.operators.temporal import expand_days
from jornada.plans import capital
from jornada.sources.sinks import correct_days
from jornada.sources.tables import scan_history


def correct_share_capital(spark: SparkSession, src: str, path: str, late: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Bring the stored daily share capital up to date with late account moves.

    ``late`` holds the account moves that were missing or different when the table at
    ``path`` was built; the source has all of them.  Companies and days on which a
    late move counts are computed anew from the source's moves of those
    companies.  Returns ``data``, ``company_id`` and the amounts in ``old`` and ``new`` of each row that changed.
    """
    lo, hi = cfg.calendar_start, cfg.calendar_end
    touched = capital.request_move_ranges(spark, src, lo, hi, late).select("company_id", "first_day", "last_day")
    affected = expand_days(touched.distinct()).distinct()
    requests = scan_history(spark, src, "share_requests", lo, hi)
    requests = requests.join(touched.select("company_id").distinct(), "company_id", "left_semi").select(F.col("id").alias("subscription_request_id")).distinct()
    moves = scan_history(spark, src, "account_moves", lo, hi).join(requests, "subscription_request_id", "left_semi")
    return correct_days(spark, path, affected, capital.share_capital_daily(spark, src, cfg, moves), ["company_id"])
