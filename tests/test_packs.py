"""Pack history checked against a plain capture-by-capture replay in pandas."""

import datetime as dt
import os

import pandas as pd
import pytest

from jornada.plans import packs
from tests.compare import assert_same_bag, rows_of_spark

TRACKED = packs.TRACKED


def _tracked(src):
    cap = pd.read_parquet(os.path.join(src, "pack_captures.parquet"))
    comp = pd.read_parquet(os.path.join(src, "company_history.parquet"))
    owners = set(comp.loc[comp.hierarchy_level == "instance", "id"])
    t = cap[(cap.pack_type == "platform_pack") & cap.community_company_id.notna()
            & cap.pack_code.notna() & cap.company_id.isin(owners)].copy()
    t["pack_servicios"] = t.pack_code
    t["date_end"] = t.date_end.where(t.date_end.notna(), dt.date(9999, 12, 31))
    t = t.drop_duplicates(subset=["captured_at", "contract_id"])
    t = t.sort_values(["captured_at", "community_company_id", "date_start", "create_date", "contract_id"],
                      ascending=[True, True, True, False, False])
    t["rn"] = t.groupby(["captured_at", "community_company_id", "date_start"]).cumcount() + 1
    return cap, t


def _same(a, b):
    return all((pd.isna(a[c]) and pd.isna(b[c])) or a[c] == b[c] for c in TRACKED)


def replay(src):
    """Sequential replay: the definition of the history, one capture at a time."""
    cap, t = _tracked(src)
    out, open_v = [], {}
    for c in sorted(cap.captured_at.unique()):
        now = {r.contract_id: r for r in t[t.captured_at == c].itertuples(index=False)}
        for k, v in list(open_v.items()):
            if k not in now:
                v["valid_to"] = c
                out.append(v)
                del open_v[k]
        for k, r in now.items():
            row = {col: getattr(r, col) for col in TRACKED}
            if k in open_v and _same(open_v[k], row):
                continue
            if k in open_v:
                open_v[k]["valid_to"] = c
                out.append(open_v.pop(k))
            open_v[k] = {"contract_id": k, **row, "valid_from": c, "valid_to": None}
    out.extend(open_v.values())
    return pd.DataFrame(out)


@pytest.fixture(scope="module")
def expected(src):
    return replay(src)


def _bag(df):
    from collections import Counter
    from tests.compare import _norm
    cols = packs.HISTORY_COLUMNS
    return Counter(tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False))


def test_history_equals_sequential_replay(spark, src, expected):
    got = rows_of_spark(packs.pack_history(spark, src).select(*packs.HISTORY_COLUMNS))
    assert got == _bag(expected)


def test_resumed_runs_equal_full_replay(spark, src, expected):
    got = rows_of_spark(packs.pack_history_resume(spark, src).select(*packs.HISTORY_COLUMNS))
    assert got == _bag(expected)


def test_rerun_and_interrupted_run_change_nothing(spark, src, expected, tmp_path):
    store = str(tmp_path / "store")
    packs.apply_captures(spark, src, store, dt.datetime(2023, 6, 30))
    # A stopped run: a half-written folder that no log row names.
    (tmp_path / "store" / "versions" / "partial").mkdir(parents=True)
    (tmp_path / "store" / "versions" / "partial" / "part-0.parquet").write_bytes(b"not parquet")
    packs.apply_captures(spark, src, store)
    again = packs.apply_captures(spark, src, store)
    assert rows_of_spark(again.select(*packs.HISTORY_COLUMNS)) == _bag(expected)


def test_one_open_version_per_contract(spark, src):
    h = packs.pack_history(spark, src)
    assert h.where("valid_to IS NULL").groupBy("contract_id").count().where("count > 1").count() == 0


def test_pack_assignments(spark, src, duck):
    assert_same_bag(packs.pack_assignments(spark, src), duck, packs.PACK_ASSIGNMENTS_SQL)


def test_pack_daily_matches_brute_force(spark, src, expected):
    h = expected[(expected.rn == 1) & expected.successor_contract_id.isna()]
    prio = {s: i for i, s in enumerate(packs.STATUS_PRIORITY, start=1)}
    want = []
    for day in pd.date_range("2024-01-01", "2024-06-30"):
        cov = h[(h.valid_from <= day) & (h.valid_to.isna() | (day < pd.to_datetime(h.valid_to)))].copy()
        if cov.empty:
            continue
        cov["p"] = cov.status.map(lambda s: prio.get(s, 5))
        cov = cov.sort_values(["community_company_id", "p", "contract_id"], ascending=[True, True, False])
        for r in cov.groupby("community_company_id").head(1).itertuples():
            want.append((day.date(), r.community_company_id, r.status, r.pack_servicios))
    from collections import Counter
    from tests.compare import _norm
    got = rows_of_spark(packs.pack_daily(spark, src))
    assert got == Counter(tuple(_norm(v) for v in w) for w in want)


def test_status_changes_and_deleted_closures(spark, src, expected):
    h = packs.pack_history(spark, src)
    closures = packs.pack_deleted_closures(spark, src, h).collect()
    starts = {(r.contract_id, r.valid_from) for r in expected.itertuples()}
    for c in closures:
        assert (c.contract_id, pd.Timestamp(c.valid_to)) not in starts
    changes = packs.pack_status_changes(spark, src, h).agg({"contracts": "sum"}).first()[0] or 0
    n = 0
    for (k, g) in expected.sort_values("valid_from").groupby("contract_id"):
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            if a.valid_to == b.valid_from and not (pd.isna(a.status) and pd.isna(b.status)) and a.status != b.status:
                n += 1
    assert changes == n
