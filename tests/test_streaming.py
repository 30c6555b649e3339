"""Streaming jobs against brute-force results, fed in shuffled batches with a restart."""

import os
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jornada.streaming import jobs
from tests.compare import _norm, rows_of_spark


def stage(src, name, folder, parts, seed=7):
    """Split a table into shuffled files; returns the file paths in arrival order."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    df = t.to_pandas().sample(frac=1.0, random_state=seed)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = df.iloc[i::parts]
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=t.schema, preserve_index=False), hidden(p))
        paths.append(p)
    return paths


def hidden(p):
    """Staged files start with a dot, which file sources skip until they arrive."""
    return os.path.join(os.path.dirname(p), "." + os.path.basename(p))


def arrive(paths):
    for p in paths:
        os.replace(hidden(p), p)


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def run_in_two_waves(tmp_path, src, name, job):
    folder = str(tmp_path / "in")
    paths = stage(src, name, folder, 6)
    arrive(paths[:3])
    work = str(tmp_path / "work")
    job(folder, work)
    arrive(paths[3:])
    first = job(folder, work)
    again = job(folder, work)
    return first, again


def test_lead_arrivals(spark, src, tmp_path):
    first, again = run_in_two_waves(
        tmp_path, src, "lead_history",
        lambda f, w: jobs.lead_arrivals_stream(spark, f, w, pattern=None, files_per_batch=1),
    )
    lh = pd.read_parquet(os.path.join(src, "lead_history.parquet"))
    firsts = lh.sort_values(["id", "dt_start", "place_id", "create_date"]).groupby("id").head(1)
    want = firsts.assign(data=firsts.create_date.dt.date).groupby(
        ["place_id", "data"], dropna=False).size().reset_index()
    assert rows_of_spark(first) == bag(want.itertuples(index=False))
    assert rows_of_spark(again) == rows_of_spark(first)


def test_posted_invoice_totals(spark, src, tmp_path):
    first, again = run_in_two_waves(
        tmp_path, src, "account_moves",
        lambda f, w: jobs.posted_invoice_totals_stream(spark, f, w, pattern=None, files_per_batch=2),
    )
    m = pd.read_parquet(os.path.join(src, "account_moves.parquet"))
    latest = m.sort_values(["id", "dt_start", "write_date"]).groupby("id").tail(1)
    posted = latest[latest.state == "posted"]
    want = posted.groupby("company_id").agg(
        posted_amount=("amount_untaxed", lambda s: sum(x for x in s if x is not None and x == x)),
        moves=("id", "size"),
    ).reset_index()
    assert rows_of_spark(first) == bag(want.itertuples(index=False))
    assert rows_of_spark(again) == rows_of_spark(first)


def test_usage_first_seen(spark, src, tmp_path):
    first, _ = run_in_two_waves(
        tmp_path, src, "usage_documents",
        lambda f, w: jobs.usage_first_seen_stream(spark, f, w, pattern=None, files_per_batch=1),
    )
    u = pd.read_parquet(os.path.join(src, "usage_documents.parquet"))
    u = u[u.company_id.notna()]
    tax = u.doc_type.isin(list(jobs.TAX_TYPES)) & u.state.isin(list(jobs.TAX_STATES))
    asset = (u.doc_type == "asset") & u.state.isin(list(jobs.ASSET_STATES))
    bank = (u.doc_type == "bank_statement") & u.state.isin(list(jobs.BANK_STATES))
    u = u.assign(q=(tax | asset | bank).astype(int))
    want = u.groupby(["company_id", "doc_type"]).agg(
        documents=("id", "size"), first_created=("create_date", "min"),
        last_created=("create_date", "max"), qualifying=("q", "sum"),
    ).reset_index()
    assert rows_of_spark(first) == bag(want.itertuples(index=False))


def test_pack_changes_match_history(spark, src, tmp_path):
    """Events of captures streamed one at a time equal those implied by the full history."""
    from pyspark.sql import functions as F

    from jornada.plans import packs

    cap = pd.read_parquet(os.path.join(src, "pack_captures.parquet"))
    folder = str(tmp_path / "caps")
    os.makedirs(folder)
    t = pq.read_table(os.path.join(src, "pack_captures.parquet"))
    for i, (c, g) in enumerate(sorted(cap.groupby("captured_at"), key=lambda x: x[0])):
        pq.write_table(pa.Table.from_pandas(g, schema=t.schema, preserve_index=False),
                       os.path.join(folder, f"cap-{i:04d}.parquet"))
    work = str(tmp_path / "work")
    got = jobs.pack_changes_stream(spark, src, folder, work, pattern=None, files_per_batch=5)
    h = packs.pack_history(spark, src)
    inst = spark.read.parquet(os.path.join(src, "pack_captures.parquet")).select("captured_at").distinct()
    want = jobs._events(h, inst)
    assert rows_of_spark(got) == rows_of_spark(want)
    kinds = {r.change for r in got.select("change").distinct().collect()}
    assert kinds <= {"insert", "update", "delete"}
    assert got.where(F.col("change") == "insert").count() > 0


STREAMS = {
    "lead_history": jobs.stream_lead_arrivals,
    "account_moves": jobs.stream_posted_invoice_totals,
    "usage_documents": jobs.stream_usage_first_seen,
    "pack_captures": jobs.stream_pack_changes,
}


@pytest.mark.parametrize("name", STREAMS)
def test_a_table_may_be_a_folder_of_files(spark, small_src, tmp_path, name):
    """The same rows come out whether a table is one file or a folder of several; an empty folder has none."""
    for table in {name, "company_history"}:
        rows = pq.read_table(os.path.join(small_src, f"{table}.parquet"))
        os.makedirs(tmp_path / "tables" / f"{table}.parquet")
        for i in range(3):
            part = rows.take([n for n in range(rows.num_rows) if n % 3 == i])
            pq.write_table(part, tmp_path / "tables" / f"{table}.parquet" / f"part-{i}.parquet")
    got = rows_of_spark(STREAMS[name](spark, str(tmp_path / "tables")))
    assert got
    assert got == rows_of_spark(STREAMS[name](spark, small_src))

    os.makedirs(tmp_path / "nothing" / f"{name}.parquet")
    assert not rows_of_spark(STREAMS[name](spark, str(tmp_path / "nothing")))
