"""Corpus operators against brute-force versions, round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jornada.llm import bpe, fingerprints, labelled, neardups, packing, passages, personal, pieces, quality, tables, token_counts, topk, toxicity, unigram

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "je", "ki") for b in ("la", "mer", "nos", "pit", "ru", "sel", "tan", "vo")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


#: Null, empty and blank texts, repeated rows, a missing id, one very long word and one long text.
ODD = [(None, "No id here."), (1, None), (2, ""), (3, " \n "), (4, "one two"), (4, "one two"), (5, "é" * 3000), (6, prose(1, 4000)), (7, "Tab\tand\nline  spaces ")]


@pytest.fixture(scope="module")
def docs(spark):
    copy = prose(1, 4000).split()
    copy[7] = "changed"
    rows = [*ODD, (8, " ".join(copy)), *((i, prose(i, 120)) for i in range(10, 40))]
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("part", F.lit(1)).withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_packing_holds_every_id_once(docs, empty):
    tokenizer = Tokenizer.from_str(bpe.read_vocabulary(None))
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in {(r.doc_id, r.text) for r in docs.collect()}}
    rows = packing.pack(docs, length=64).orderBy("sequence_id", "offset").collect()
    assert sum(r.length for r in rows) == sum(len(ids[r.doc_id]) for r in docs.collect())
    for r in rows:
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length].tolist()
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    sizes = []
    for _, group in itertools.groupby(rows, key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        sizes.append(at)
    assert set(sizes[:-1]) == {64} and sizes[-1] <= 64
    assert packing.pack(empty).count() == 0


def test_chunked_encoding_is_as_good_as_whole_and_decodes(docs, empty):
    model = unigram.unigram(unigram.read_model(None))
    score = {i: s for s, i in model.pieces.values()}
    total = lambda ids: sum(score.get(i, 0) for i in np.frombuffer(ids, "<u4").tolist())
    whole = sorted(((r.doc_id or 0, total(r.ids), len(r.ids)) for r in pieces.encode(docs).collect()))
    parts = pieces.encode(docs, chunk=50)
    assert np.allclose(whole, sorted((r.doc_id or 0, total(r.ids), len(r.ids)) for r in parts.collect()))
    text = lambda rows: sorted((r.doc_id or 0, r.text or "") for r in rows)
    assert text(pieces.decode(parts).collect()) == text(docs.collect())
    counts = token_counts.count_tokens(docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens * 4) for r in counts) == sorted((d, n) for d, _, n in whole)
    assert pieces.encode(empty).count() == token_counts.count_tokens(empty).count() == 0


def test_near_duplicates_match_brute_force(spark, empty):
    rows = [(i, t) for i, t in ODD if i is not None]
    base = prose(99, 100).split()
    for i in range(80):  # copies with a few words changed, some too many
        copy = list(base)
        for at in np.random.default_rng(i).choice(100, i % 7, replace=False):
            copy[at] = f"new{i}x{at}"
        rows.append((100 + i, " ".join(copy)))
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = neardups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id, r.n_shingles) for r in found} == {(i, root[i], len(sets[i])) for i in sets}
    assert neardups.near_duplicates(empty).count() == 0


def test_shared_passages_are_found_and_cut(spark, docs, empty):
    shared = prose(7, 60)
    rows = [(1, f"{prose(1, 80)} {shared} {prose(2, 70)}"), (2, f"{prose(3, 30)} {shared}"), (3, prose(4, 300)), (4, None), (5, "")]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(2, 1)}
    assert shared in rows[1][1][min(r.start for r in found) : max(r.end for r in found)]
    assert passages.shared_passages(empty).count() == 0
    assert {r.doc_id for r in passages.shared_passages(docs).collect()} == {8}


def test_a_passage_is_found_behind_documents_with_parts_of_it(spark):
    rows = []
    for i in range(0, 120, 4):
        words = prose(1000 + i, 60).split()
        parts = [words[:40], words[-40:], words, words]
        rows += [(i + k, " ".join([prose(2000 + i + k, 60), *part, prose(3000 + i + k, 60)])) for k, part in enumerate(parts)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(i + 3, i + 2) for i in range(0, 120, 4)}


def test_a_passage_is_found_behind_a_common_line_of_almost_its_length(spark):
    line, rows = prose(900, 48).split(), []
    for i in range(0, 60, 2):
        more = prose(1000 + i, 14).split()
        # Two documents share 62 words; all of them share 48.
        rows += [(i + k, " ".join([prose(2000 + i + k, 60), *line, *more, prose(3000 + i + k, 60)])) for k in range(2)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(i + 1, i) for i in range(0, 60, 2)} <= {(r.doc_id, r.source_id) for r in found}


def test_a_frequent_signature_is_joined_once_however_it_is_spread(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "int(id) AS at", "IF(id < 2900, 1L, id) AS key")
    keys = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    found = passages._joined(rows, keys)
    assert found.count() == 3000 and found.where("key = 1 AND first = 0").count() == 2900


def test_a_passage_is_found_with_a_word_added_or_missing(spark):
    rows = []
    for i in range(0, 90, 3):
        words = prose(4000 + i, 60).split()
        copies = [words, [*words[:30], "added", *words[30:]], [*words[:28], *words[29:]]]
        rows += [(i + k, " ".join([prose(5000 + i + k, 60), *copy, prose(6000 + i + k, 60)])) for k, copy in enumerate(copies)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {i + k for i in range(0, 90, 3) for k in (1, 2)}
    assert all(50 <= len(rows[r.doc_id][1][r.start : r.end].split()) <= 66 and r.doc_id // 3 == r.source_id // 3 for r in found)


def test_confirmed_personal_data_and_mentions_like_it(docs, empty):
    # Invented numbers and addresses.
    text = "Call +1 (389) 555-5010, later 389-555-5010. a.b@x.com_q@y.org 10.0.0.1 999.1.1.1, 4041894974608795, 4041894974608796"
    field = personal.learn(docs)
    known, spans = personal.personal_data(text, field)
    assert [text[a:b] for a, b, _ in known] == ["+1 (389) 555-5010", "a.b@x.com", "_q@y.org", "10.0.0.1", "4041894974608795"]
    assert "389-555-5010" in [text[a:b] for a, b, _ in spans] and set(known) <= set(spans)
    assert personal.find(docs, field).count() == docs.count() and personal.find(empty, personal.learn(empty)).count() == 0


def test_a_like_mention_counts_however_common_its_form_is(spark):
    # Invented numbers.
    rows = [(i, f"Call +1 (389) 555-{i:04}. Ref 212-555-{i:04}, 646-555-{i:04}") for i in range(1000, 1400)]
    field = personal.learn(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "Call +1 (389) 555-5010, later 389-555-5010, not 212-555-7788"
    assert [text[a:b] for a, b, _ in personal.personal_data(text, field)[1]] == ["+1 (389) 555-5010", "389-555-5010"]


def test_rare_forms_count_in_a_large_corpus(spark):
    # Invented numbers, each form in one document of 30,000.
    rare = ["+" + separator.join("1234567890123456"[:n]) for separator in " .-" for n in range(10, 16)]
    texts = F.array(*map(F.lit, rare))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < len(rare), F.get(texts, F.col("id").cast("int"))).otherwise("none").alias("text"))
    assert sum(form.startswith("+") for form in personal.learn(docs).forms) == len(rare)


def test_toxicity_and_quality_learn_from_labels(spark, docs, empty):
    bad = [prose(i, 60) + (" you grobnik" + ["", "s", "ish"][i % 3] if i % 2 else "") for i in range(400)]
    corpus = spark.createDataFrame(list(enumerate(bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(400)], "doc_id long, toxic int, quality int")
    lexicon = toxicity.learn_from(corpus, labels)
    rows = corpus.select("doc_id", toxicity.score(lexicon, "text").alias("s"), (labelled.remainder(5) == 0).alias("held_out")).collect()
    assert any(r.held_out for r in rows) and all((r.s >= 0.5) == bool(r.doc_id % 2) for r in rows)
    assert toxicity.density(lexicon.automaton(), "you gr0bnik") > 0
    assert docs.select(toxicity.score(lexicon, "text").alias("s")).where("s IS NULL").count() == 0

    junk = spark.createDataFrame([(i, prose(i, 80) if i % 3 else "SPAM!! " * 50) for i in range(300)], "doc_id long, text string")
    model = quality.learn_from(junk, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int"))
    assert all((r.score >= quality.CUT) == (r.doc_id % 3 > 0) for r in quality.score(junk, model).collect())
    assert quality.score(docs, quality.learn_from(empty, labels)).count() == docs.count()


def test_fingerprints_compare_with_the_next_document(docs, empty):
    rows = fingerprints.compare_edited(docs).collect()
    order = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda x: (x[0] is None, -(x[0] or 0), x[1]))
    expected = set()
    for (i, a), (_, b) in zip(order, [*order[1:], order[0]], strict=True):
        half = len(a) // 2
        expected.add((i, len(a), hashlib.sha256((a[: len(a) - half] + b[:half]).encode()).hexdigest()))
    assert len(rows) == len(order) and {(r.doc_id, r.n_chars, r.edited_sha256) for r in rows} == expected
    assert fingerprints.compare_edited(empty).count() == 0


def test_fingerprints_keep_all_anchors_in_order():
    a, b, shared = prose(1, 20_000), prose(2, 20_000), prose(3, 100)
    changed = a[:50_000] + "X" + a[50_001:]
    half = len(a) // 2
    texts = [a, changed, a[half:] + a[:half], f"{a} {shared}", f"{shared} {b}", b]
    one, other, turned, end, start, last = fingerprints.fingerprints(fingerprints.pa.array(texts))
    assert fingerprints.write(one) != fingerprints.write(other) and 0.99 < fingerprints.likeness(one, other) < 1
    assert 0.4 < fingerprints.likeness(one, turned) < 0.6
    assert fingerprints.likeness(end, start) > fingerprints.likeness(one, last)


def test_nearest_vectors_match_brute_force(spark):
    v = np.random.default_rng(0).integers(-100, 100, (300, 8))
    v[50:90] = v[0]  # ties
    rows = [(i, x) for i, x in enumerate((v / 256).tolist())] + [(1000, None), (1050, [float("nan")] * 8)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    expected = set()
    for q in range(0, 300, 50):
        s = v @ v[q]
        best = [i for i in np.lexsort((np.arange(300), -s)) if i != q][:5]
        expected |= {(q, n + 1, int(i), int(s[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in topk.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected


def test_pipeline_keeps_clean_documents(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {8} and kept.columns == docs.columns
    for stage in (corpus_pipeline.cut_shared_passages, corpus_pipeline.redact_personal_data):
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 1


def test_split_texts_keep_their_ids(spark):
    texts = [(None, prose(1, 300)), (2**60 + 1, prose(2, 300)), (2**60 + 1, prose(2, 300)), (7, prose(3, 250)), (8, "short"), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = pieces.encode(docs, chunk=100, decoded=True).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t or "") for i, t in texts)


def test_long_numbers_and_large_ids_in_personal_data(spark):
    # Invented addresses, one with very many zeros.
    rows = [(None, "10.0.0.1"), (2**60 + 1, f"x {'0' * 5000}10.0.0.1 y 1.2.3.{'9' * 5000}"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.n_ip) for r in personal.find(docs, personal.learn(docs)).collect()} == {(None, 1), (2**60 + 1, 1), (3, 0)}


def test_a_repeated_query_is_asked_once(spark):
    rows = [(i, [i, 1]) for i in range(10)] + [(0, [0, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>").withColumn("part", F.lit(1))
    found = topk.nearest(vectors, vectors.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(found)] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert topk.nearest(vectors.where("false"), vectors).count() == topk.nearest(vectors, vectors.where("false")).count() == 0


def test_batches_of_whole_texts_are_bounded(spark, empty):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    tables.stored(empty, "none")
    long = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("long text "), 2000).alias("text"))
    assert max(r.bytes for r in long.mapInArrow(sizes, "bytes long").collect()) < 2 * tables.BATCH_BYTES


def test_all_stages_take_odd_rows_and_columns(spark, tmp_path):
    # Invented texts, the toxic ones marked by a made-up word.
    texts = [(i, prose(i, 60) + (" you grobnik" if i % 2 else "")) for i in range(200)] + [(500, None), (501, ""), (502, prose(0, 60)), (502, prose(0, 60))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("shared_spans", F.lit("x"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {*range(0, 200, 2), 500, 501}
    nothing = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
