"""Products don't depend on the session's time zone."""

from __future__ import annotations

import pytest

from jornada.plans import hierarchy
from jornada.sources.tables import current_rows, scan_current


@pytest.mark.parametrize("product", [
    lambda spark, src: current_rows(scan_current(spark, src, "company_history")).select("id", "name"),
    lambda spark, src: hierarchy.history_in_range(spark, src),
])
def test_same_rows_in_another_time_zone(spark, small_src, product):
    before = sorted(map(str, product(spark, small_src).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert before and sorted(map(str, product(spark, small_src).collect())) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
