"""The stored daily products, and where later products get them from.

A product that builds on others asks for them by name.  ``computed`` derives
them from the sources; ``stored`` reads what the night's run has just written,
so nothing is computed twice.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.config import RunConfig
from jornada.plans import capital, hierarchy, leads, members, packs, partners, projects, receivables, usage
from jornada.sources.sinks import read_if_stored

#: Gives a daily product by its name.
Source = Callable[[str], DataFrame]


@dataclasses.dataclass(frozen=True)
class DailyProduct:
    name: str
    build: Callable[[SparkSession, str, RunConfig], DataFrame]
    keys: tuple[str, ...]
    dealt: bool = False  # its rows come dealt out by their days


DAILY_PRODUCTS = [
    DailyProduct("instance_daily", hierarchy.instance_daily, ("id_instance",)),
    DailyProduct("coordinator_daily", hierarchy.coordinator_daily, ("id_coordinator",)),
    DailyProduct("community_daily", hierarchy.community_daily, ("id_community",)),
    DailyProduct("coordinator_community_counts", hierarchy.coordinator_community_counts, ("id_coordinator",)),
    DailyProduct("partner_daily", partners.partner_daily, ("id_partner",), dealt=True),
    DailyProduct("company_partner_daily", partners.company_partner_daily, ("id_partner",), dealt=True),
    DailyProduct("members_daily", members.members_daily, ("id_community",)),
    DailyProduct("guests_daily", members.guests_daily, ("id_community",)),
    DailyProduct("share_capital_daily", capital.share_capital_daily, ("company_id",)),
    DailyProduct("receivables_daily", receivables.receivables_daily, ("id_community",)),
    DailyProduct("self_consumption_daily", projects.self_consumption_daily, ("company_id",)),
    DailyProduct("tax_usage_daily", usage.tax_usage_daily, ("company_id",)),
    DailyProduct("asset_usage_daily", usage.asset_usage_daily, ("company_id",)),
    DailyProduct("bank_usage_daily", usage.bank_usage_daily, ("company_id",)),
    DailyProduct("supplier_usage_daily", usage.supplier_usage_daily, ("id_community",)),
    DailyProduct("pack_daily", packs.pack_daily, ("community_company_id",)),
    DailyProduct("backfilled_pack_daily", packs.backfilled_pack_daily, ("community_company_id",)),
    DailyProduct("leads_daily", leads.leads_daily, ("place_id", "team_id")),
]


def days_between(df: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return df.where(F.col("data").between(F.lit(lo), F.lit(hi)))


def computed(spark: SparkSession, src: str, cfg: RunConfig) -> Source:
    """Products derived from the sources for the days of a run."""
    builds = {p.name: p.build for p in DAILY_PRODUCTS}
    return lambda name: builds[name](spark, src, cfg)


def stored(spark: SparkSession, store: str, lo: dt.date, hi: dt.date, like: Source) -> Source:
    """The stored days ``lo..hi`` of the products under ``store``.

    A product that never had a row has no files; ``like`` tells its columns.
    """
    def product(name: str) -> DataFrame:
        table = read_if_stored(spark, f"{store}/{name}")
        return like(name).limit(0) if table is None else days_between(table, lo, hi)

    return product
