"""Ranked search against a score of every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jornada.llm import ranked


def terms(text: str | None) -> Counter:
    return Counter(re.findall(ranked.TERM, re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))


def test_ranks_equal_those_of_a_full_scan(spark, monkeypatch):
    rng = np.random.default_rng(3)
    word = lambda n: [f"T{int(x)}" for x in rng.zipf(1.4, n) if x < 5000]
    rows = [(i, "-".join(word(int(rng.integers(1, 80))))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "?!"), (403, "t1 " * 5000), (404, rows[3][1]), (None, "t1 t2"), (405, "À ÉS İ t1é")]
    items = [(i, " ".join(word(12))) for i in range(20)] + [(50, None), (51, "t1 T1 t2"), (51, "t1 T1 t2"), (52, "nowhere"), (None, "t1"), (53, "Às És à İ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"block": F.lit("x"), "term": F.lit(1), "score": F.lit(0)})
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(1))

    known = [(i, terms(text)) for i, text in rows if i is not None]
    n, total = sum(1 for _, c in known if c), sum(sum(c.values()) for _, c in known)
    df = Counter(t for _, c in known for t in c)
    expected = set()
    for item, text in set(items) - {(None, "t1")}:
        scores = []
        for doc, c in known:
            m = 25 + (75 * sum(c.values()) * n) // total
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t, r in terms(text).items() if t in c)
            scores += [(-score, doc)] if score > 0 else []
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    for bundle, block in ((256, 1 << 14), (4, 40)):
        monkeypatch.setattr(ranked, "BUNDLE", bundle)
        monkeypatch.setattr(ranked, "BLOCK_DOCS", block)
        assert {tuple(r) for r in ranked.search(docs, queries).collect()} == expected
    assert ranked.search(docs.where("false"), queries).count() == ranked.search(docs, queries.where("false")).count() == 0
