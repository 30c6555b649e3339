"""Company hierarchy products: instances, coordinators, communities per day.

Companies form three fixed levels (instance, coordinator, community) in one
versioned table.  Each product picks the versions valid on each day of the
calendar; names carrying a deleted, on-hold or test marker are excluded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.config import DEFAULT, RunConfig
from jornada.functions.names import NAME_MARKERS, has_marker
from jornada.operators.temporal import day_range, expand_days
from jornada.plans.inputs import (
    clean_at_level,
    collapsed_postcodes,
    company_ranges,
    present_communities,
)
from jornada.sources.sinks import store_daily
from jornada.sources.tables import scan_current, scan_history


def history_in_range(
    spark: SparkSession, src: str, lo: dt.date | None = None, hi: dt.date | None = None,
    cfg: RunConfig = DEFAULT,
) -> DataFrame:
    """Company versions that can touch the refresh window, boundary versions kept.

    ``dt_start <= hi`` and ``dt_end >= lo`` (dates as midnight): the version
    ending exactly at midnight of ``lo`` stays for inclusive-end joins.  NULL
    bounds fail both comparisons and drop out.  A bag: repeats stay.
    """
    lo = lo or cfg.window_start
    hi = hi or cfg.as_of
    return scan_history(spark, src, "company_history", lo, hi)


def instance_daily(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One row per day and valid instance-level company version (no name filter)."""
    c = company_ranges(spark, src, cfg.calendar_start, cfg.calendar_end)
    c = c.where(F.col("hierarchy_level") == "instance")
    return expand_days(
        c.select(
            F.col("id").alias("id_instance"),
            F.col("legal_form").alias("instance_legal_form"),
            F.col("name").alias("instance_name"),
            F.col("comercial_name").alias("instance_comercial_name"),
            F.col("create_date").alias("instance_create_date"),
            "first_day",
            "last_day",
        )
    ).select(
        "data", "id_instance", "instance_legal_form", "instance_name",
        "instance_comercial_name", "instance_create_date",
    )


def coordinator_daily(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One row per day and valid clean-named coordinator version, with its instance."""
    c = clean_at_level(company_ranges(spark, src, cfg.calendar_start, cfg.calendar_end), "coordinator")
    return expand_days(
        c.select(
            F.col("id").alias("id_coordinator"),
            F.col("legal_form").alias("coordinator_legal_form"),
            F.col("name").alias("coordinator_name"),
            F.col("comercial_name").alias("coordinator_comercial_name"),
            F.col("email").alias("coordinator_email"),
            F.col("create_date").alias("coordinator_create_date"),
            F.col("partner_id").alias("coordinator_id_partner"),
            F.col("parent_id").alias("id_instance"),
            "community_type",
            F.lit(None).cast("string").alias("community_status"),
            "first_day",
            "last_day",
        )
    ).select(
        "data", "id_coordinator", "coordinator_legal_form", "coordinator_name",
        "coordinator_comercial_name", "coordinator_email", "coordinator_create_date",
        "coordinator_id_partner", "id_instance", "community_type", "community_status",
    )


COMMUNITY_COLUMNS = [
    "data", "id_community", "community_name", "community_legal_form", "id_coordinator",
    "community_type", "community_status", "completed_percentage", "community_map_place_id",
    "allow_new_members", "community_comercial_name", "community_email",
    "community_create_date", "community_id_partner",
]

# The public map whose places represent real communities.
COMMUNITY_MAP_ID = 1


def community_daily(
    spark: SparkSession, src: str, cfg: RunConfig = DEFAULT, map_id: int = COMMUNITY_MAP_ID
) -> DataFrame:
    """The daily bag of communities, in three populations.

    * real communities, each with the active places on the community map that
      point at its landing page that day (one row per place; no place gives
      one row and a completion of 100);
    * map-only places, shown under their negated id, unless their landing page
      belongs to a clean community valid on any calendar day (that link is not
      tied to the day);
    * coordinators as stand-ins named ``"Coord. <name>"``.
    """
    lo, hi = cfg.calendar_start, cfg.calendar_end
    comp = company_ranges(spark, src, lo, hi)
    places = day_range(scan_history(spark, src, "place_history", lo, hi), lo, hi)

    real = expand_days(clean_at_level(comp, "community"))
    linked = expand_days(
        places.where(F.col("active") & (F.col("map_id") == map_id)).select(
            F.col("landing_id").alias("p_landing"),
            F.col("id").alias("p_id"),
            F.col("completed_percentage").alias("p_pct"),
            "first_day",
            "last_day",
        )
    ).withColumnRenamed("data", "p_data")
    a = real.join(
        linked,
        (F.col("data") == F.col("p_data")) & (F.col("landing_page_id") == F.col("p_landing")),
        "left",
    ).select(
        "data",
        F.col("id").alias("id_community"),
        F.col("name").alias("community_name"),
        F.col("legal_form").alias("community_legal_form"),
        F.col("parent_id").alias("id_coordinator"),
        "community_type",
        F.lit(None).cast("string").alias("community_status"),
        F.coalesce(F.col("p_pct"), F.lit(100).cast("decimal(18,4)")).alias("completed_percentage"),
        F.col("p_id").alias("community_map_place_id"),
        "allow_new_members",
        F.col("comercial_name").alias("community_comercial_name"),
        F.col("email").alias("community_email"),
        F.col("create_date").alias("community_create_date"),
        F.col("partner_id").alias("community_id_partner"),
    )

    # A landing page links on any calendar day, not only the days being built.
    every_day = company_ranges(spark, src, cfg.full_start, hi)
    linked_pages = clean_at_level(every_day, "community").select(
        F.col("landing_page_id").alias("lp")
    ).where(F.col("lp").isNotNull()).distinct()
    map_only = places.join(linked_pages, F.col("landing_id") == F.col("lp"), "left_anti")
    b = expand_days(
        map_only.select(
            (-F.col("id")).alias("id_community"),
            F.concat(F.col("name"), F.lit(" - "), F.col("address_txt")).alias("community_name"),
            F.lit("N/A").alias("community_legal_form"),
            F.lit(None).cast("bigint").alias("id_coordinator"),
            F.col("category_name").alias("community_type"),
            F.lit("mapa").alias("community_status"),
            "completed_percentage",
            F.col("id").alias("community_map_place_id"),
            F.lit(None).cast("boolean").alias("allow_new_members"),
            F.lit(None).cast("string").alias("community_comercial_name"),
            F.lit(None).cast("string").alias("community_email"),
            F.lit(None).cast("timestamp_ntz").alias("community_create_date"),
            F.lit(None).cast("bigint").alias("community_id_partner"),
            "first_day",
            "last_day",
        )
    )

    c = expand_days(
        clean_at_level(comp, "coordinator").select(
            F.col("id").alias("id_community"),
            F.concat(F.lit("Coord. "), F.col("name")).alias("community_name"),
            F.col("legal_form").alias("community_legal_form"),
            F.col("id").alias("id_coordinator"),
            "community_type",
            F.lit(None).cast("string").alias("community_status"),
            F.lit(None).cast("decimal(18,4)").alias("completed_percentage"),
            F.lit(None).cast("bigint").alias("community_map_place_id"),
            "allow_new_members",
            F.col("comercial_name").alias("community_comercial_name"),
            F.col("email").alias("community_email"),
            F.col("create_date").alias("community_create_date"),
            F.col("partner_id").alias("community_id_partner"),
            "first_day",
            "last_day",
        )
    )
    return (
        a.select(*COMMUNITY_COLUMNS)
        .unionByName(b.select(*COMMUNITY_COLUMNS))
        .unionByName(c.select(*COMMUNITY_COLUMNS))
    )


def company_hierarchy_daily(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each clean community per day with its coordinator and instance as they stood that day.

    Parents are matched on ``(day, id)`` among all valid versions, with no name
    or level filter; missing parents give NULLs and several valid parent
    versions give several rows.
    """
    lo, hi = cfg.calendar_start, cfg.calendar_end
    comp = company_ranges(spark, src, lo, hi)
    base = expand_days(
        clean_at_level(comp, "community").select(
            F.col("id").alias("id_community"), F.col("parent_id").alias("id_coordinator"),
            "first_day", "last_day",
        )
    )
    every = expand_days(comp.select("id", "name", "parent_id", "first_day", "last_day"))
    coord = every.select(
        F.col("data").alias("c_data"), F.col("id").alias("c_id"),
        F.col("name").alias("coordinator_name"), F.col("parent_id").alias("id_instance"),
    )
    inst = every.select(
        F.col("data").alias("i_data"), F.col("id").alias("i_id"),
        F.col("name").alias("instance_name"),
    )
    return (
        base.join(
            coord,
            (F.col("data") == F.col("c_data")) & (F.col("id_coordinator") == F.col("c_id")),
            "left",
        )
        .join(
            inst,
            (F.col("data") == F.col("i_data")) & (F.col("id_instance") == F.col("i_id")),
            "left",
        )
        .select("data", "id_community", "id_coordinator", "coordinator_name", "id_instance", "instance_name")
    )


def _presence(spark: SparkSession, src: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """``(data, id, parent_id, allow_new_members)`` for clean communities, one
    day before ``lo`` included so arrivals on ``lo`` can be judged."""
    return present_communities(
        spark, src, lo - dt.timedelta(days=1), hi, extra=("parent_id", "allow_new_members")
    )


def coordinator_community_counts(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per day and coordinator: clean communities, by pack, and how many are new.

    New means present that day but not the day before, judged from the
    history (also on the first calendar day).  Rows are reduced to one per
    ``(day, coordinator, community)`` before counting, so every count is a
    plain conditional count with no distinct aggregation.
    """
    return counts_for_days(spark, src, cfg.calendar_start, cfg.calendar_end)


def counts_for_days(spark: SparkSession, src: str, lo: dt.date, hi: dt.date) -> DataFrame:
    pres = _presence(spark, src, lo, hi)
    ids = pres.select("data", "id").distinct()
    yesterday = ids.select(F.date_add("data", 1).alias("data"), "id").withColumn("seen", F.lit(True))
    per = (
        pres.where(F.col("data") >= F.lit(lo))
        .groupBy("data", F.col("parent_id").alias("id_coordinator"), "id")
        .agg(
            F.bool_or(F.col("allow_new_members").eqNullSafe(False)).alias("p1"),
            F.bool_or(F.col("allow_new_members").eqNullSafe(True)).alias("p2"),
        )
        .join(yesterday, ["data", "id"], "left")
    )
    return per.groupBy("data", "id_coordinator").agg(
        F.count("*").alias("communities"),
        F.count_if("p1").alias("pack1"),
        F.count_if("p2").alias("pack2"),
        F.count_if(F.col("seen").isNull()).alias("new_communities"),
    )


def community_departures(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per day, clean communities present the day before but absent that day.

    The day before is read from the history, so a community that leaves on
    the first calendar day is reported too.  The coordinator is the least
    parent among the community's versions of the day before.
    """
    lo, hi = cfg.calendar_start, cfg.to_today
    pres = _presence(spark, src, lo, hi)
    before = pres.groupBy(F.date_add("data", 1).alias("data"), "id").agg(
        F.min("parent_id").alias("id_coordinator")
    ).where(F.col("data").between(F.lit(lo), F.lit(hi)))
    today = pres.select("data", "id").distinct()
    return before.join(today, ["data", "id"], "left_anti").select(
        "data", F.col("id").alias("id_community"), "id_coordinator"
    )


def coordinator_rollup(
    spark: SparkSession, src: str, cfg: RunConfig = DEFAULT,
    members: DataFrame | None = None, capital: DataFrame | None = None,
) -> DataFrame:
    """Per day and coordinator: present communities, their members and capital.

    ``members`` is the members product (``data, id_community, socies``) and
    ``capital`` the share capital product (``data, company_id,
    sr_amount_untaxed``); both have one row per day and company, so each
    community adds its figures once per group.
    """
    from jornada.plans.capital import share_capital_daily
    from jornada.plans.members import members_daily

    lo, hi = cfg.calendar_start, cfg.calendar_end
    members = members if members is not None else members_daily(spark, src, cfg)
    capital = capital if capital is not None else share_capital_daily(spark, src, cfg)
    pres = present_communities(spark, src, lo, hi).select(
        "data", F.col("parent_id").alias("id_coordinator"), "id"
    ).distinct()
    m = members.select("data", F.col("id_community").alias("id"), "socies")
    k = capital.select("data", F.col("company_id").alias("id"), "sr_amount_untaxed")
    return (
        pres.join(m, ["data", "id"], "left")
        .join(k, ["data", "id"], "left")
        .groupBy("data", "id_coordinator")
        .agg(
            F.count("*").alias("communities"),
            F.sum(F.coalesce(F.col("socies"), F.lit(0))).cast("bigint").alias("socies_total"),
            F.sum(F.coalesce(F.col("sr_amount_untaxed"), F.lit(0))).cast("decimal(38,2)").alias(
                "capital_total"
            ),
        )
    )


def region_rollup(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per day and region: present communities, placed by their company partner's postcode."""
    lo, hi = cfg.calendar_start, cfg.calendar_end
    pres = present_communities(spark, src, lo, hi, extra=("partner_id",)).select(
        "data", "id", "partner_id"
    ).distinct()
    partners = expand_days(
        day_range(scan_history(spark, src, "partner_history", lo, hi), lo, hi)
        .select(F.col("id").alias("pid"), "zip", "first_day", "last_day")
        .join(collapsed_postcodes(spark, src).select("cp", "name_ccaa"), F.col("zip") == F.col("cp"), "left")
        .select("pid", "name_ccaa", "first_day", "last_day")
    ).withColumnRenamed("data", "p_data")
    placed = pres.join(
        partners,
        (F.col("data") == F.col("p_data")) & (F.col("partner_id") == F.col("pid")),
        "left",
    )
    return (
        placed.select("data", F.col("name_ccaa").alias("ccaa"), "id")
        .distinct()
        .groupBy("data", "ccaa")
        .agg(F.count("*").alias("communities"))
    )


def name_marker_audit(spark: SparkSession, src: str, markers=NAME_MARKERS) -> DataFrame:
    """Company names excluded by a marker, with which of the markers applies."""
    c = scan_current(spark, src, "company_history").select("id", "name").where(F.col("name").isNotNull())
    flags = [has_marker("name", m) for m in markers]
    cond = flags[0]
    for f in flags[1:]:
        cond = cond | f
    return c.where(cond).distinct().select(
        "id", "name",
        has_marker("name", markers[0]).alias("has_delete"),
        has_marker("name", markers[1]).alias("has_on_hold"),
        has_marker("name", markers[2]).alias("has_prova"),
    )


# ---- stored variants: the daily products are written partitioned by day ----

def instance_daily_stored(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return store_daily(spark, instance_daily(spark, src, cfg), "instance_daily", ["id_instance"])


def coordinator_daily_stored(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return store_daily(spark, coordinator_daily(spark, src, cfg), "coordinator_daily", ["id_coordinator"])


def community_daily_stored(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return store_daily(spark, community_daily(spark, src, cfg), "community_daily", ["id_community"])


# ---- reference SQL (DuckDB) stating what each product returns ----
# Written as plain range joins against a generated calendar, so that they
# check the interval arithmetic of the Spark plans independently.

CALENDAR_CTE = """cal AS (
  SELECT CAST(range AS DATE) AS data
  FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY))"""

CLEAN = """{t}.name IS NOT NULL AND lower({t}.name) NOT LIKE '%delete%'
  AND lower({t}.name) NOT LIKE '%on-hold%' AND lower({t}.name) NOT LIKE '%prova%'"""

HISTORY_IN_RANGE_SQL = """
SELECT * FROM company_history
WHERE dt_start <= TIMESTAMP '2024-06-30 00:00:00' AND dt_end >= TIMESTAMP '2024-06-25 00:00:00'
"""

INSTANCE_DAILY_SQL = f"""
WITH {CALENDAR_CTE}
SELECT d.data, c.id AS id_instance, c.legal_form AS instance_legal_form, c.name AS instance_name,
       c.comercial_name AS instance_comercial_name, c.create_date AS instance_create_date
FROM cal d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end
WHERE c.hierarchy_level = 'instance'
"""

COORDINATOR_DAILY_SQL = f"""
WITH {CALENDAR_CTE}
SELECT d.data, c.id AS id_coordinator, c.legal_form AS coordinator_legal_form,
       c.name AS coordinator_name, c.comercial_name AS coordinator_comercial_name,
       c.email AS coordinator_email, c.create_date AS coordinator_create_date,
       c.partner_id AS coordinator_id_partner, c.parent_id AS id_instance, c.community_type,
       CAST(NULL AS VARCHAR) AS community_status
FROM cal d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end
WHERE c.hierarchy_level = 'coordinator' AND {CLEAN.format(t='c')}
"""

COMMUNITY_DAILY_SQL = f"""
WITH {CALENDAR_CTE},
real_c AS (
  SELECT d.data, c.* FROM cal d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end
  WHERE c.hierarchy_level = 'community' AND {CLEAN.format(t='c')}),
pl AS (
  SELECT d.data, p.* FROM cal d JOIN place_history p ON p.dt_start <= d.data AND d.data < p.dt_end),
linked AS (SELECT DISTINCT landing_page_id FROM real_c WHERE landing_page_id IS NOT NULL)
SELECT r.data, r.id AS id_community, r.name AS community_name, r.legal_form AS community_legal_form,
       r.parent_id AS id_coordinator, r.community_type, CAST(NULL AS VARCHAR) AS community_status,
       coalesce(p.completed_percentage, 100) AS completed_percentage, p.id AS community_map_place_id,
       r.allow_new_members, r.comercial_name AS community_comercial_name, r.email AS community_email,
       r.create_date AS community_create_date, r.partner_id AS community_id_partner
FROM real_c r LEFT JOIN pl p ON p.data = r.data AND p.landing_id = r.landing_page_id
     AND p.active AND p.map_id = 1
UNION ALL
SELECT p.data, -p.id, p.name || ' - ' || p.address_txt, 'N/A', NULL, p.category_name, 'mapa',
       p.completed_percentage, p.id, NULL, NULL, NULL, NULL, NULL
FROM pl p WHERE NOT EXISTS (SELECT 1 FROM linked l WHERE l.landing_page_id = p.landing_id)
UNION ALL
SELECT d.data, c.id, 'Coord. ' || c.name, c.legal_form, c.id, c.community_type, NULL, NULL, NULL,
       c.allow_new_members, c.comercial_name, c.email, c.create_date, c.partner_id
FROM cal d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end
WHERE c.hierarchy_level = 'coordinator' AND {CLEAN.format(t='c')}
"""

COMPANY_HIERARCHY_DAILY_SQL = f"""
WITH {CALENDAR_CTE},
v AS (SELECT d.data, c.* FROM cal d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end)
SELECT b.data, b.id AS id_community, b.parent_id AS id_coordinator, co.name AS coordinator_name,
       co.parent_id AS id_instance, i.name AS instance_name
FROM v b
LEFT JOIN v co ON co.data = b.data AND co.id = b.parent_id
LEFT JOIN v i ON i.data = b.data AND i.id = co.parent_id
WHERE b.hierarchy_level = 'community' AND {CLEAN.format(t='b')}
"""

PRESENCE_CTE = f"""cal2 AS (
  SELECT CAST(range AS DATE) AS data
  FROM range(DATE '2023-12-31', DATE '2024-07-01', INTERVAL 1 DAY)),
pres AS (
  SELECT d.data, c.id, c.parent_id, c.allow_new_members, c.partner_id
  FROM cal2 d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end
  WHERE c.hierarchy_level = 'community' AND {CLEAN.format(t='c')})"""

COORDINATOR_COMMUNITY_COUNTS_SQL = f"""
WITH {PRESENCE_CTE}
SELECT p.data, p.parent_id AS id_coordinator, count(DISTINCT p.id) AS communities,
       count(DISTINCT CASE WHEN p.allow_new_members = false THEN p.id END) AS pack1,
       count(DISTINCT CASE WHEN p.allow_new_members = true THEN p.id END) AS pack2,
       count(DISTINCT CASE WHEN NOT EXISTS (
           SELECT 1 FROM pres y WHERE y.id = p.id AND y.data = p.data - 1) THEN p.id END)
         AS new_communities
FROM pres p WHERE p.data >= DATE '2024-01-01'
GROUP BY p.data, p.parent_id
"""

COORDINATOR_COMMUNITY_COUNTS_WINDOW_SQL = f"""
SELECT * FROM ({COORDINATOR_COMMUNITY_COUNTS_SQL}) c
WHERE c.data BETWEEN DATE '2024-06-25' AND DATE '2024-06-30'
"""

COMMUNITY_DEPARTURES_SQL = f"""
WITH {PRESENCE_CTE}
SELECT y.data + 1 AS data, y.id AS id_community, min(y.parent_id) AS id_coordinator
FROM pres y
WHERE y.data + 1 <= DATE '2024-06-30'
  AND NOT EXISTS (SELECT 1 FROM pres t WHERE t.id = y.id AND t.data = y.data + 1)
GROUP BY y.data + 1, y.id
"""

REGION_ROLLUP_SQL = f"""
WITH {PRESENCE_CTE},
pc AS (SELECT cp, max(name_ccaa) AS name_ccaa FROM postcodes GROUP BY cp),
pv AS (SELECT p.id, p.zip, p.dt_start, p.dt_end FROM partner_history p)
SELECT x.data, pc.name_ccaa AS ccaa, count(DISTINCT x.id) AS communities
FROM pres x
LEFT JOIN pv ON pv.id = x.partner_id AND pv.dt_start <= x.data AND x.data < pv.dt_end
LEFT JOIN pc ON pc.cp = pv.zip
WHERE x.data >= DATE '2024-01-01'
GROUP BY x.data, pc.name_ccaa
"""

NAME_MARKER_AUDIT_SQL = """
SELECT DISTINCT id, name, lower(name) LIKE '%delete%' AS has_delete,
       lower(name) LIKE '%on-hold%' AS has_on_hold, lower(name) LIKE '%prova%' AS has_prova
FROM company_history
WHERE name IS NOT NULL AND (lower(name) LIKE '%delete%' OR lower(name) LIKE '%on-hold%'
      OR lower(name) LIKE '%prova%')
"""


def company_ancestry(spark: SparkSession, src: str) -> DataFrame:
    """All ancestors of each company through current parent links, with the fewest links.

    Breadth-first joins over the link table; a cycle makes a company its own
    ancestor, and ancestors without rows of their own still appear.
    """
    from jornada.operators.graph import reachable
    from jornada.sources.tables import current_rows

    links = current_rows(scan_current(spark, src, "company_history")).where(
        F.col("parent_id").isNotNull()
    ).select(F.col("id").alias("src"), F.col("parent_id").alias("dst"))
    r = reachable(links)
    return r.select(F.col("src").alias("id"), F.col("dst").alias("ancestor_id"), "distance")


COMPANY_ANCESTRY_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT id, parent_id FROM company_history
  WHERE dt_end = TIMESTAMP '9999-12-31 00:00:00' AND parent_id IS NOT NULL),
walk(id, ancestor_id, distance) AS (
  SELECT id, parent_id, 1 FROM links
  UNION
  SELECT w.id, l.parent_id, w.distance + 1 FROM walk w JOIN links l ON l.id = w.ancestor_id
  WHERE w.distance < 64)
SELECT id, ancestor_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2
"""


def community_presence_spans(spark: SparkSession, src: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per clean community, each maximal run of consecutive calendar days it is present.

    The day ranges of its clean community versions are merged per id
    (overlapping or adjacent ranges join), so no day is expanded; ``days`` is
    the length of the run.  Tells how long communities stay and when they
    leave and come back.
    """
    from jornada.operators.intervals import merge_intervals

    lo, hi = cfg.calendar_start, cfg.calendar_end
    c = clean_at_level(company_ranges(spark, src, lo, hi), "community").select(
        "id", "first_day", F.date_add("last_day", 1).alias("end_excl")
    )
    runs = merge_intervals(c, ["id"], "first_day", "end_excl", "first_day", "end_excl")
    return runs.select(
        F.col("id").alias("id_community"),
        "first_day",
        F.date_sub("end_excl", 1).alias("last_day"),
        F.datediff("end_excl", "first_day").cast("bigint").alias("days"),
    )


COMMUNITY_PRESENCE_SPANS_SQL = f"""
WITH {CALENDAR_CTE},
p AS (SELECT DISTINCT d.data, c.id FROM cal d JOIN company_history c ON c.dt_start <= d.data AND d.data < c.dt_end
      WHERE c.hierarchy_level = 'community' AND {CLEAN.format(t='c')}),
g AS (SELECT id, data, data - CAST(row_number() OVER (PARTITION BY id ORDER BY data) AS INTEGER) AS grp FROM p)
SELECT id AS id_community, min(data) AS first_day, max(data) AS last_day, count(*) AS days
FROM g GROUP BY id, grp
"""
