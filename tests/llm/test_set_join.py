"""The set join against a comparison of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from jornada.llm import setjoin


def texts() -> list[tuple[int | None, str | None]]:
    rng = np.random.default_rng(5)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 400, n)]
    rows: list[tuple[int | None, str | None]] = [(None, "no id"), (1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (5, "one TWO"), (6, "two one")]
    common = word(80)
    for family in range(6):  # copies of copies: chains of links, and pairs just under the limit
        text, start = word(90) + common, 100 * (family + 1)
        for i in range(25):
            text = list(text)
            for at in rng.integers(0, len(text), rng.integers(0, 6)):
                text[at] = f"new{start}x{i}x{at}"
            rows.append((start + i, " ".join(text)))
    return rows


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    rows = texts()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets if i is not None}
    links = [(a, b) for a, b in itertools.combinations(root, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "token": F.lit("x"), "prefix": F.lit(0)})
    expected = sorted((i or 0, len(sets[i]), root.get(i)) for i, _ in rows)
    assert len(set(root.values())) < len(root) - 50
    for large in (50, 3):  # with long lists, compared in blocks, too
        monkeypatch.setattr(setjoin, "LARGE", large)
        monkeypatch.setattr(setjoin, "BLOCK", 10 * large)
        assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in setjoin.similar_sets(docs).collect()) == expected
    assert setjoin.similar_sets(docs.where("false")).count() == 0


def test_counts_that_follow_from_the_set_before_are_right():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 1000, 200).astype(np.uint64))
    probes = [np.setdiff1d(base, base[i : i + 5]) for i in range(20)] + [np.arange(50, dtype=np.uint64), np.zeros(0, np.uint64), base]
    sets = [np.unique(rng.integers(0, 1000, n).astype(np.uint64)) for n in (1, 50, 300)]
    for one, counts in zip(probes, setjoin.shared_counts(sets, probes), strict=True):
        assert counts.tolist() == [len(np.intersect1d(one, x)) for x in sets]
