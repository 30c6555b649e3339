"""The Merkle manifest against a plain version that builds each tree in a list.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from jornada.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text: str | None) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings on its left and right, level by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in under[at]:
                    paths[i].append((nodes[run.start : at], nodes[at + 1 : run.stop]))
        nodes, under = [sha(*(nodes[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], paths


def test_manifest_equals_a_plain_one(spark):
    rows = [(i, f"line {i}\nend", source, "ca", 10) for source, n in (("web", 28), ("", 1), ("é", 9), (None, 4), ("a", 3)) for i in range(n)]
    rows += [(5, "line 5\nend", "web", "ca", 10), (None, None, "web", None, None), (7, "other", "web", "ca", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs = docs.withColumns({"tree": F.lit("x"), "size": F.lit(1), "path": F.lit(None)})
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle.manifest(docs.withColumn("received", received), "received").collect()

    trees, expected = {}, []
    for row in docs.collect():
        trees.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), row))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        trees[source].sort(key=lambda x: x[:3])
    grown = [grow([x[2] for x in trees[source]]) for source in order]
    root, above = grow([x[0] for x in grown])
    for source, (subroot, paths), upper in zip(order, grown, above, strict=True):
        for (*_, digest, row), path in zip(trees[source], paths, strict=True):
            folded = leaf(row, row.text.replace("\n", "") if row.text and row.doc_id % 2 == 0 else row.text)
            for left, right in path + upper:
                folded = sha(*left, folded, *right)
            siblings = [x for left, right in path + upper for x in left + right]
            expected.append((digest, subroot, root, siblings, folded, folded == root))
    got = [(r.leaf, r.subroot, r.root, [bytes(x).hex() for step in r.path for x in step.others], r.folded_root, r.verified) for r in found]
    assert sorted(got) == sorted(expected)
    assert {r.verified for r in found if r.doc_id is not None and r.doc_id % 2 and r.doc_id != 7} == {True}


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "only", None, None, None)], "doc_id long, text string, source string, lang string, n_chars long")
    (row,) = merkle.manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.path == []
    assert merkle.manifest(docs.where("false")).count() == 0
