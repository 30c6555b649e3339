"""Near-duplicate documents: groups linked by a Jaccard similarity of 0.75 or more.

Equal shingle sets are one node from the start.  Nodes that share a MinHash
band meet in a bucket.  Nobody is compared with everybody: each bucket has a
leader, the member that shares most buckets with others, and the members are
compared with it.  Those it links are one component, and only nodes of
different components are compared further: with other leaders for some rounds,
then each with each, in blocks where a bucket is large.  So a bucket of a million copies costs about a million
comparisons, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.minhash import sketch
from jornada.llm.tables import sent, stored

ROUNDS = 4
#: A similarity of 0.75 gives 16 different bits of 128 on average; 40 or more have a probability of 1 in 10**9.
_MOST_BITS = 40
#: In buckets up to this size, comparing each with each costs little.
_LARGE = 50
#: Members of a large bucket that one task compares with as many others.
_BLOCK = 500


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for the nodes of links ``a``, ``b``.

    Each round takes the smallest label of all neighbours, then that label's own label.
    """
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("to")).union(links.select("b", "a")).distinct()
    edges = stored(edges, "edges")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("to")).alias("component")), "labels")
    while True:
        near = edges.join(labels.select(F.col("node").alias("to"), F.col("component").alias("c")), "to").groupBy("node").agg(F.min("c").alias("c"))
        after = labels.join(near, "node").select("node", F.least("component", "c").alias("next"), F.col("component").alias("old"))
        far = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        after = stored(after.join(far, "next").select("node", F.least("next", "further").alias("component"), "old"), "labels")
        labels = after.drop("old")
        if after.where("component != old").isEmpty():
            return labels


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle sets of texts, made slice by slice as they are wanted."""
    for _, _, *part in W.slices(column):
        yield from W.shingle_sets(*part)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts' full shingle sets are similar enough.

    Texts of ``a`` travel once for each pair, those of ``b`` once in all: leaders belong in ``b``.
    """

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _sets(batch.column("text_a")), _sets(batch.column("text_b"))
            keep = []
            for x, y in zip(a, b, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= 75 * (len(x) + len(y) - shared) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    n = pairs.count()
    both = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")).join(sent(pairs, n), "a")
    leaders = texts.join(sent(pairs.select(F.col("b").alias("node")).distinct(), n), "node", "left_semi")
    both = both.join(leaders.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"), "links")


def _links_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components within large buckets; ``members`` has ``band``, ``node``, ``component``.

    A bucket belongs to its most frequent component.  Only nodes of others
    remain to be compared, in blocks of a bounded size and without writing
    pairs down: a task gets one block of them and one of the bucket's members.
    """
    owner = members.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("owner"))
    groups = stored(members.join(owner, "band").select("owner", "node", "component").distinct(), "groups")
    blocks = lambda n: F.ceil(n / _BLOCK).cast("int")
    sizes = groups.groupBy("owner").agg(blocks(F.count("*")).alias("n_x"), blocks(F.count_if(F.col("owner") != F.col("component"))).alias("n_y")).where("n_y > 0")
    rows = groups.join(sizes, "owner").join(texts, "node")
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    x = rows.select("owner", "node", "component", "text", own("n_x").alias("x"), each("n_y").alias("y"))
    y = rows.where(F.col("owner") != F.col("component")).select("owner", "node", "component", "text", own("n_y").alias("y"), each("n_x").alias("x"))
    y = y.toDF(*y.columns)  # columns of its own, which a cogroup needs

    def compare(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        sets = list(_sets(pa.array(x.text, pa.string())))
        sizes, found = np.array([len(s) for s in sets]), []
        if sets and len(y):
            # An inverted index of the block: who holds each shingle.
            shingles, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles)
            different, first = np.unique(shingles[order], return_index=True)
            holder, first = holder[order], np.append(first, len(order))
            for node, component, one in zip(y.node, y.component, _sets(pa.array(y.text, pa.string())), strict=True):
                at = np.minimum(np.searchsorted(different, one), len(different) - 1)
                shared = np.bincount(W.gather(holder, first, at[different[at] == one])[0], minlength=len(sets))
                linked = x[(100 * shared >= 75 * (sizes + len(one) - shared)) & (x.component != component).to_numpy()]
                found += [(node, other) for other in linked.drop_duplicates("component").node]
        return pd.DataFrame(found, columns=["a", "b"])

    key = ["owner", "x", "y"]
    return stored(x.groupBy(key).cogroup(y.groupBy(key)).applyInPandas(compare, "a long, b long"), "links")


def _could_link(a: str, b: str) -> Column:
    """By size and by the bits of the signatures, without their texts."""
    bits = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in (0, 1))
    low, high = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (bits < _MOST_BITS) & (100 * low >= 75 * high)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts; needs ``doc_id`` and ``text``, one row out for each in.

    Words are split at ASCII white space and compared without regard to the case
    of A-Z, in sets of five-word shingles; a text of fewer words is one shingle.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links) and ``kept`` (whether it is its own).  A text without
    words is linked with nothing.  Rows of one ``doc_id`` with different texts
    count as one document; a row without ``doc_id`` has a component only if an
    equal text has an id.
    """
    sketches = stored(sketch(docs), "sketches")
    sets = sketches.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("node"), *(F.first(x).alias(x) for x in ("bands", "bits", "n_shingles"))
    )
    sets = stored(sets.where(F.col("node").isNotNull()), "sets")

    met = sets.select("node", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(met.join(shared, "band"), "members")
    # How much a node has in common with others: leaders are the most central ones.
    central = members.groupBy("node").agg(F.sum("size").alias("shares"))
    nodes = stored(central.join(sets.select("node", "bits", "n_shingles"), "node"), "nodes")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    texts = stored(texts.join(sent(nodes.select("node").distinct(), nodes.count()), "node", "left_semi"), "texts")

    links = tested = None
    labels = nodes.select("node", F.col("node").alias("component")).distinct()
    for turn in range(ROUNDS + 1):
        known = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        known = known.select(F.struct("node", "bits", "n_shingles", "component", "shares").alias("x"), "node")
        here = members.select("band", "node").join(known, "node").select("band", "x")
        mixed = here.groupBy("band").agg(
            F.min("x.component").alias("low"), F.max("x.component").alias("high"),
            F.max_by("x", F.struct(F.floor(F.log2("x.shares")), F.xxhash64("x.node", F.lit(turn)))).alias("y"),
        ).where("low != high")
        if turn < ROUNDS:
            pairs = here.join(mixed.select("band", "y"), "band").where((F.col("x.component") != F.col("y.component")) & _could_link("x", "y"))
            # One leader for each node and round.
            pairs = pairs.groupBy("x.node").agg(F.max_by("y", F.struct("y.shares", "y.node")).alias("y")).select("node", F.col("y.node").alias("leader"))
        else:
            here = here.join(mixed.select("band"), "band").select("band", "x")
            here = stored(here.join(here.groupBy("band").agg((F.count("*") > _LARGE).alias("large")), "band"), "mixed")
            blocks = _links_in_blocks(here.where("large").select("band", "x.node", "x.component"), texts)
            small = here.where("NOT large").select("band", "x")
            pairs = small.join(small.select("band", F.col("x").alias("y")), "band").where((F.col("x.component") < F.col("y.component")) & _could_link("x", "y"))
            pairs = pairs.select(F.col("x.node").alias("node"), F.col("y.node").alias("leader"))
        pairs = pairs.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti") if tested else pairs, "pairs")
        if turn < ROUNDS and pairs.isEmpty():
            continue
        found = _links(pairs, texts)
        found = found.union(blocks) if turn == ROUNDS else found
        pairs = pairs.union(pairs.select("b", "a"))
        links, tested = (links.union(found), tested.union(pairs)) if links else (found, pairs)
        labels = components(links)

    nodes_of_sets = sets.select("set_key", "node").join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_key").join(nodes_of_sets, "set_key", "left")
    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
