"""Exact similarity join of shingle sets, by skipping within index lists and between similar sets.

Equal sets are one node.  A set's rarest shingles are its prefix: two sets that
are similar enough have one in common, so only sets that meet in an index list
of a prefix shingle are compared.  Lists are kept in blocks by set size, and an
entry's place in its prefix bounds what the two sets can still share; what can't
reach the threshold is skipped without looking at the sets.

Sets that are much alike share their answers.  First every set is compared with
one leader of its lists; those it links are one component, and only sets of
different components meet again.  What is left is compared in blocks, where a
set's shared counts follow from those of a similar set before it, by the
shingles in which the two differ.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.neardups import components
from jornada.llm.tables import sent, stored

SHINGLE_WORDS = 4
#: Two sets link with 100 * intersection >= PERCENT * union.
PERCENT = 85
#: Shingles are counted in so many buckets (4 MB); the counts only order them, so shared buckets do no harm.
BUCKETS = 1 << 20
ROUNDS = 3
#: In lists up to this length, comparing each with each costs little.
LARGE = 50
#: Sets of a longer list that one task compares with as many others.
BLOCK = 500


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in W.slices(column):
        hashes, first = W.shingles(W.split(data, offsets), SHINGLE_WORDS)
        for a, b in zip(first, first[1:]):
            yield np.unique(hashes[a:b])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each bucket occur in all documents."""
    width = BUCKETS >> 6

    def rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in W.slices(batch.column("text")):
                total += np.bincount(_bucket(W.shingles(W.split(data, offsets), SHINGLE_WORDS)[0]), minlength=BUCKETS)
        yield rows(dict(enumerate(total.reshape(-1, width))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield rows(totals)

    kind = "part int, counts binary"
    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, kind).repartition("part").mapInArrow(add, kind)
    found = {part: np.frombuffer(counts, np.int64) for part, counts in counted.collect()}
    out = np.concatenate([found.get(part, np.zeros(width, np.int64)) for part in range(BUCKETS // width)])
    return np.minimum(out, np.iinfo(np.uint32).max).astype(np.uint32)


def prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``prefix``, the set's rarest shingles in order."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in W.slices(batch.column("text")):
                hashes, first = W.shingles(W.split(data, offsets), SHINGLE_WORDS)
                sizes, keys, prefix = [], [], []
                for a, b in zip(first, first[1:]):
                    one = np.unique(hashes[a:b])
                    n = len(one)
                    sizes.append(n)
                    keys.append(hashlib.blake2b(one.tobytes(), digest_size=16).digest() if n else None)
                    # A link needs this many shingles in common, so one of the others is among them.
                    most = n - -(-PERCENT * n // 100) + 1
                    rare = one[np.argsort(counts[_bucket(one)], kind="stable")[:most]] if n else one
                    prefix.append(rare.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(prefix, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "prefix"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, prefix array<long>")


def _can_link(a: str, b: str) -> Column:
    """Whether two entries of one list can belong to similar sets, by sizes and by what follows in either set."""
    shared = F.least(f"{a}.rest", f"{b}.rest")
    return shared * (100 + PERCENT) >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full sets are similar enough; ``b`` are the few leaders."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b")), strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    n = pairs.count()
    both = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")).join(sent(pairs, n), "a")
    leaders = texts.join(sent(pairs.select(F.col("b").alias("node")).distinct(), n), "node", "left_semi")
    both = both.join(leaders.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"), "links")


def shared_counts(sets: list[np.ndarray], probes: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each probe, how many shingles it shares with each of the sets.

    A probe that is much like the one before it starts from that one's counts
    and only looks up the shingles in which they differ.
    """
    holder = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    different, first = np.unique(shingles[order], return_index=True)
    holder, first = holder[order], np.append(first, len(order))

    def holders(of: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(different, of), len(different) - 1)
        return np.bincount(W.gather(holder, first, at[different[at] == of])[0], minlength=len(sets))

    before, counts = np.zeros(0, np.uint64), np.zeros(len(sets), np.int64)
    for one in probes:
        more, less = np.setdiff1d(one, before, assume_unique=True), np.setdiff1d(before, one, assume_unique=True)
        counts = counts + holders(more) - holders(less) if len(more) + len(less) < len(one) else holders(one)
        before = one
        yield counts


def _compare(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
    """Links of the sets of ``y`` with those of ``x`` in other components, one for each component."""
    found = []
    x, y = x.sort_values("n_shingles"), y.sort_values(["alike", "n_shingles"])
    sets = list(_sets(pa.array(x.text, pa.string())))
    if sets and len(y):
        sizes = np.array([len(s) for s in sets])
        probes = list(_sets(pa.array(y.text, pa.string())))
        for node, component, one, shared in zip(y.node, y.component, probes, shared_counts(sets, probes), strict=True):
            linked = x[(100 * shared >= PERCENT * (sizes + len(one) - shared)) & (x.component != component).to_numpy()]
            found += [(node, other) for other in linked.drop_duplicates("component").node]
    return pd.DataFrame(found, columns=["a", "b"])


def _links_in_blocks(lists: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components within lists; ``lists`` has ``token``, ``node``, ``component`` and ``n``.

    A list belongs to its most frequent component, and lists of one owner are
    compared at once: the sets of other components with all, in bounded blocks.
    """
    sizes = lists.groupBy("token", "component").agg(F.count("*").alias("rows"))
    owner = sizes.groupBy("token").agg(F.max_by("component", F.struct("rows", "component")).alias("owner"))
    groups = lists.join(owner, "token").groupBy("owner", "node", "component").agg(F.min("token").alias("alike"), F.first("n").alias("n_shingles"))
    groups = stored(groups, "groups")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = groups.groupBy("owner").agg(blocks(F.count("*")).alias("n_x"), blocks(F.count_if(F.col("owner") != F.col("component"))).alias("n_y")).where("n_y > 0")
    rows = groups.join(sizes, "owner").join(texts, "node")
    own = lambda by, n: F.pmod(F.xxhash64(by), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["owner", "node", "component", "alike", "n_shingles", "text"]
    x = rows.select(*columns, own("node", "n_x").alias("x"), each("n_y").alias("y"))
    y = rows.where(F.col("owner") != F.col("component")).select(*columns, own("node", "n_y").alias("y"), each("n_x").alias("x"))
    y = y.toDF(*y.columns)  # columns of its own, which a cogroup needs
    key = ["owner", "x", "y"]
    return stored(x.groupBy(key).cogroup(y.groupBy(key)).applyInPandas(_compare, "a long, b long"), "links")


def _mixed(lists: DataFrame, *more: Column) -> DataFrame:
    """The lists (``token``) that hold sets of more than one component."""
    found = lists.groupBy("token").agg(F.min("x.component").alias("low"), F.max("x.component").alias("high"), *more)
    return found.where("low != high").drop("low", "high")


def _by_size(lists: DataFrame) -> DataFrame:
    """Splits lists into blocks by set size, each set in its own and the next one.

    Sizes of similar sets differ by less than a block's width, so the two meet.
    """
    block = F.floor(F.log(F.col("x.n").cast("double")) / -math.log(PERCENT / 100))
    return lists.select("token", "x", F.explode(F.array(block, block + 1)).alias("block")).select(F.xxhash64("token", "block").alias("token"), "x")


def similar_sets(docs: DataFrame) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 or more; needs ``doc_id`` and ``text``, one row out for each in.

    Words are split at ASCII white space and compared without regard to the case
    of A-Z, in sets of four-word shingles; a text of fewer words is one shingle.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable over links.  A text without words, or null, is linked with nothing.
    Rows of one ``doc_id`` with different texts count as one document; a row
    without ``doc_id`` has a component only if an equal set has an id.  Other
    columns don't matter, and an empty table gives none.
    """
    all_sets = stored(prefixes(docs, bucket_counts(docs)), "prefixes")
    sets = all_sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    sets = stored(sets.where("node IS NOT NULL"), "sets")

    # ``rest``: the set's shingles from this one on, and so the most it can share after a first common one.
    entries = sets.select("node", "n", F.posexplode("prefix").alias("place", "token")).select("token", "node", "n", (F.col("n") - F.col("place")).alias("rest"))
    long = entries.groupBy("token").agg(F.count("*").alias("size")).where("size > 1")
    lists = stored(entries.join(long, "token"), "lists")
    central = lists.groupBy("node").agg(F.sum("size").alias("shares"))
    central = stored(central, "central")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    texts = stored(texts.join(sent(central.select("node"), central.count()), "node", "left_semi"), "texts")

    found = tested = None
    labels = central.select("node", F.col("node").alias("component"))
    for turn in range(ROUNDS + 1):
        known = central.join(labels, "node", "left").select("node", "shares", F.coalesce("component", "node").alias("component"))
        here = lists.select("token", "node", "n", "rest").join(known, "node").select("token", F.struct("node", "n", "rest", "component", "shares").alias("x"))
        leader = F.max_by("x", F.struct(F.floor(F.log2("x.shares")), F.xxhash64("x.node", F.lit(turn))))
        mixed = _mixed(here, leader.alias("y"))
        if turn < ROUNDS:
            pairs = here.join(mixed, "token").where((F.col("x.component") != F.col("y.component")) & _can_link("x", "y"))
            pairs = pairs.groupBy("x.node").agg(F.max_by("y.node", F.struct("y.shares", "y.node")).alias("b")).select(F.col("node").alias("a"), "b")
        else:
            here = _by_size(here.join(mixed.select("token"), "token"))
            here = stored(here.join(_mixed(here, (F.count("*") > LARGE).alias("large")), "token"), "mixed")
            in_blocks = _links_in_blocks(here.where("large").select("token", "x.node", "x.component", "x.n"), texts)
            small = here.where("NOT large").select("token", "x")
            pairs = small.join(small.select("token", F.col("x").alias("y")), "token").where((F.col("x.component") < F.col("y.component")) & _can_link("x", "y"))
            pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti") if tested else pairs, "pairs")
        new = _links(pairs, texts)
        new = new.union(in_blocks) if turn == ROUNDS else new
        pairs = pairs.union(pairs.select("b", "a"))
        found, tested = (found.union(new), tested.union(pairs)) if found else (new, pairs)
        labels = components(found)

    classes = sets.select("set_key", "node").join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    out = all_sets.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of documents that are linked by similar shingle sets."""
    return similar_sets(spark.read.parquet(f"{source_dir}/documents.parquet"))
