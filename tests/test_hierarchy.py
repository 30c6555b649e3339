import os
import re

import pytest

from jornada.plans import hierarchy as h
from tests.compare import assert_same_bag
from tests.conftest import duck_for

CASES = [
    ("history_in_range", h.history_in_range, h.HISTORY_IN_RANGE_SQL),
    ("instance_daily", h.instance_daily, h.INSTANCE_DAILY_SQL),
    ("coordinator_daily", h.coordinator_daily, h.COORDINATOR_DAILY_SQL),
    ("community_daily", h.community_daily, h.COMMUNITY_DAILY_SQL),
    ("company_hierarchy_daily", h.company_hierarchy_daily, h.COMPANY_HIERARCHY_DAILY_SQL),
    ("coordinator_community_counts", h.coordinator_community_counts, h.COORDINATOR_COMMUNITY_COUNTS_SQL),
    ("community_departures", h.community_departures, h.COMMUNITY_DEPARTURES_SQL),
    ("region_rollup", h.region_rollup, h.REGION_ROLLUP_SQL),
    ("name_marker_audit", h.name_marker_audit, h.NAME_MARKER_AUDIT_SQL),
    ("community_presence_spans", h.community_presence_spans, h.COMMUNITY_PRESENCE_SPANS_SQL),
    ("coordinator_community_counts_odd", h.coordinator_community_counts, h.COORDINATOR_COMMUNITY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, src, duck, name, fn, sql):
    if name.endswith("_odd"):
        odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
        assert_same_bag(fn(spark, odd), duck_for(odd), sql)
    else:
        assert_same_bag(fn(spark, src), duck, sql)


def daily_broadcasts(df, capsys) -> list[str]:
    """Joins on a day and an id that send one side whole to every task."""
    df.explain()
    return re.findall(r"BroadcastHashJoin \[(?=[^\]]*\bdata#)[^\]]*, [^\]]*\]", capsys.readouterr().out)


@pytest.mark.parametrize("fn", [h.company_hierarchy_daily, h.region_rollup])
def test_rows_per_day_are_never_broadcast(spark, src, capsys, fn):
    assert not daily_broadcasts(fn(spark, src), capsys)
