"""The marts and the checks on them, from small tables with rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from jornada.config import RunConfig
from jornada.plans import hierarchy, packs
from jornada.sources.schemas import DDL

START, END = dt.datetime(2024, 1, 1), dt.datetime(9999, 12, 31)
FIRST, LAST = dt.date(2024, 6, 28), dt.date(2024, 6, 30)
#: Three days; the second community appears on the last one.
RUN = RunConfig(calendar_start=FIRST, calendar_end=LAST, as_of=LAST, lookback=1)
LATE = dt.datetime(2024, 6, 29, 12)


def version(**columns):
    return {"dt_start": START, "dt_end": END} | columns


def company(id, level, name, parent=None, **more):
    return version(id=id, hierarchy_level=level, name=name, parent_id=parent, partner_id=id + 1000, create_date=START) | more


def world() -> dict[str, list[dict]]:
    return {
        "company_history": [
            company(1, "instance", "Instance"), company(2, "coordinator", "North", 1),
            company(10, "community", "Sun", 2, allow_new_members=True, landing_page_id=7),
            company(11, "community", "Wind", 2, allow_new_members=False, dt_start=LATE),
            company(12, "community", "[DELETE] Old", 2, allow_new_members=True),
        ],
        "partner_history": [version(id=1010, active=True, zip="08001", city="own"), version(id=1002, active=True, zip="17001", city="Girona"), *(version(id=i, active=i != 53) for i in range(50, 55))],
        "postcodes": [{"cp": "08001", "name_ccaa": "Catalunya", "name_provincia": "Barcelona", "name_comarca": "Barcelonès", "name_municipi": "Barcelona"}],
        "memberships": [
            {"id": i, "company_id": 10, "partner_ref": f"res.partner,{p}", "kind": kind, "member": kind == "membership", "effective_date": dt.date(2024, 1, 5)}
            for i, (p, kind) in enumerate([(50, "membership"), (51, "membership"), (53, "membership"), (54, "guest")])
        ],
        "account_moves": [version(id=1, company_id=10, partner_id=50, journal_code="SUBJ", move_type="out_invoice", state="posted", payment_state="paid", subscription_request_id=5, amount_untaxed=Decimal("100.00"), invoice_date=dt.date(2024, 2, 1), write_date=START)],
        "share_requests": [version(id=5, company_id=10, partner_id=50, state="paid", subscription_mode="voluntary", ordered_parts=1)],
        "energy_projects": [version(id=1, project_id=1, company_id=c, project_state="active", power=Decimal("12.5"), fee_contract_id=1) for c in (10,)],
        "place_history": [
            version(id=70, name="Pin", address_txt="Street 1", company_id=1, map_id=1, map_name="Map", landing_id=7, category_name="solar", presenter_model_id=4, status="published", active=True, completed_percentage=Decimal(60), key_submissions_target_reached=True, key_group_activated=False, postcode="08001"),
            version(id=71, name="Free", address_txt="Street 2", company_id=1, map_id=1, map_name="Map", category_name="solar", presenter_model_id=7, status="published", active=True, completed_percentage=Decimal(10), postcode="99999", town="Far"),
        ],
        "lead_history": [version(id=i, place_id=70, team_id=101 + i, active=i < 3, is_key_submission=i == 1, create_date=START) for i in range(4)],
        "lead_answers": [version(submission_id=i, key="ce_member_implication", value=v) for i, v in enumerate(["leadership", "low"])],
        "pack_captures": [
            {"captured_at": dt.datetime(2024, 6, d, 2), "contract_id": 9, "company_id": 1, "community_company_id": 10, "pack_type": "platform_pack", "pack_code": "basic", "status": status, "date_start": dt.date(2024, 6, 27), "date_end": dt.date(2026, 1, 31), "create_date": START}
            for d, status in ((29, "in_progress"), (30, "paused"))
        ],
    }


def write(spark, folder, tables: dict[str, list[dict]]) -> str:
    for name, ddl in DDL.items():
        columns = spark.createDataFrame([], ddl).columns
        rows = [tuple(row.get(c) for c in columns) for row in tables.get(name, [])]
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("world"), world())


def pick(df, *columns):
    return sorted(((r.data.day, *(r[c] for c in columns)) for r in df.collect()), key=repr)


def test_coordinator_rollup(spark, source):
    found = hierarchy.coordinator_rollup(spark, source, RUN)
    assert pick(found, "id_coordinator", "communities", "socies_total") == [(28, 2, 1, 2), (29, 2, 1, 2), (30, 2, 2, 2)]


def test_backfilled_history_ends_where_captures_begin(spark, source):
    found = {(r.status, r.valid_from, r.valid_to) for r in packs.pack_history_backfill(spark, source).collect()}
    first, second = dt.datetime(2024, 6, 29, 2), dt.datetime(2024, 6, 30, 2)
    assert found == {("paused", dt.datetime(2024, 6, 27), first), ("in_progress", first, second), ("paused", second, None)}
