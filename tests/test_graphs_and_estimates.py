"""Graph walks against brute-force walks; estimates against exact values."""

import os

import pandas as pd
import pytest
from jornada.plans import  packs, pin_model
from jornada.sources.tables import scan_current


def walk(links, start):
    """Follow links from start: (end, depth, cyclic)."""
    seen, cur, depth = {start}, start, 0
    while True:
        nxt = links.get(cur)
        if nxt is None or (isinstance(nxt, float) and pd.isna(nxt)):
            return cur, depth, False
        nxt = int(nxt)
        if nxt not in links:
            return nxt, depth + 1, False
        if nxt in seen:
            return None, None, True
        seen.add(nxt)
        cur, depth = nxt, depth + 1


def test_contract_successor_chains(spark, src):
    c = pd.read_parquet(os.path.join(src, "pack_captures.parquet"))
    last = c[c.captured_at == c.groupby("contract_id").captured_at.transform("max")]
    links = {int(r.contract_id): r.successor_contract_id for r in last.itertuples()}
    want = {k: walk(links, k) for k in links}
    got = {r.contract_id: (r.final_contract_id, r.chain_length, r.cyclic)
           for r in packs.contract_successor_chains(spark, src).collect()}
    assert got == want


def test_follow_links_on_made_up_cycle(spark):
    from jornada.operators.graph import follow_links

    # Made-up links: 1->2->3->1 is a cycle, 4 leads into it, 5->6 ends at a non-node 9.
    nodes = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, 1), (5, 6), (6, 9), (7, None)], "id bigint, nxt bigint")
    got = {r.id: (r.end_id, r.depth, r.cyclic) for r in follow_links(nodes).collect()}
    assert got == {1: (None, None, True), 2: (None, None, True), 3: (None, None, True),
                   4: (None, None, True), 5: (9, 2, False), 6: (9, 1, False), 7: (7, 0, False)}


def test_pin_model_beats_chance_on_held_out_places(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = pin_model.pin_activation_model(spark, src)
    labels = pin_model.place_labels(scan_current(spark, src, "place_history"))
    rows = out.join(labels, "place_id").collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    pos = [r.probability for r in rows if r.label == 1]
    neg = [r.probability for r in rows if r.label == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc >= 0.75
    again = {r.place_id: r.probability for r in pin_model.pin_activation_model(spark, src).collect()}
    assert again == {r.place_id: r.probability for r in out.collect()}
