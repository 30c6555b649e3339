"""A Merkle manifest of a table of documents: one root, and a proof for every row.

The rows of each source form a tree, and the sources' trees form one more.  A
level of a tree is a table of nodes numbered from 0.  Nodes of a run find each
other by joins on computed numbers: the next ones of the same run, counted
round it.  The first of each run then gives the parent.  All joins are on
(tree, number), which is unique, so a source with a third of all rows spreads
like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jornada.llm.tables import stored

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def as_text(x: Column) -> Column:
    """Bytes in lower-case hexadecimal digits."""
    return F.lower(F.hex(x))


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row: each value after its length in bytes, null as a dash."""
    text = [x.cast("string") for x in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text))


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, as_text), "")


def numbered(df: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Adds ``at``, each row's number from 0 within its ``tree``, and ``size``, the tree's rows.

    Rows are dealt out by range, so that no task holds a whole tree; where a
    part of a tree begins follows from the counts of the parts before it.
    """
    order = [tree, *order]
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "placed")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    # One row for each part of a tree, however many rows the tree has.
    whole = Window.partitionBy(tree)
    before = F.sum("rows").over(whole.orderBy("part")) - F.col("rows")
    parts = parts.withColumns({"size": F.sum("rows").over(whole), "before": before}).drop("rows")
    found = placed.join(parts, [tree, "part"])
    return found.withColumn("at", F.col("place") - F.col("first") + F.col("before")).drop("place", "part", "first", "before")


def levels(nodes: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """All levels of the trees of ``nodes``, from the given one up; each written once.

    Nodes have ``tree``, ``at``, ``size`` and ``digest``, the first level more
    columns if wanted.  Each level adds ``slot``, a node's place in its run, and
    ``others``, the digests of the run's other nodes from left to right.  A tree
    ends at the level where its ``size`` is 1.
    """
    out, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        slot = (F.col("at") % fanout).cast("int")
        level = nodes.withColumn("slot", slot)
        for step in range(1, fanout):
            sibling = nodes.select("tree", F.col("at").alias("sibling"), F.col("digest").alias(f"after_{step}"))
            level = level.withColumn("sibling", F.col("at") - F.col("slot") + (F.col("slot") + step) % fanout)
            level = level.join(sibling, ["tree", "sibling"], "left").drop("sibling")
        # Counted round the run, those after its end are the ones on the left.
        round_ = F.array(*(F.col(f"after_{step}") for step in range(1, fanout)))
        left = F.slice(round_, fanout - F.col("slot"), F.col("slot"))
        right = F.slice(round_, F.lit(1), fanout - 1 - F.col("slot"))
        level = level.withColumn("others", F.filter(F.concat(left, right), lambda x: x.isNotNull()))
        level = stored(level.drop(*(f"after_{step}" for step in range(1, fanout))), "level")
        out.append(level)
        if largest <= 1:
            return out
        first = level.where((F.col("slot") == 0) & (F.col("size") > 1))
        nodes = first.select(
            "tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("size") / fanout).alias("size"),
            digest(as_text(F.col("digest")), _joined(F.col("others"))).alias("digest"),
        )
        largest = -(-largest // fanout)


def tops(trees: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of each tree's last node."""
    last = [level.where("size = 1").select("tree", "digest") for level in trees]
    out = last[0]
    for x in last[1:]:
        out = out.union(x)
    return out


def with_paths(trees: list[DataFrame], above: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The first level with ``path``: for each level from there up, the node's ``slot`` and its ``others``.

    ``above`` has a ``tree`` and the ``path`` from its last node on.  Paths are
    handed down from parents to children, so the upper part of a path is made once.
    """
    paths = None
    for level in reversed(trees):
        step = F.array(F.struct("slot", "others"))
        last = level.where("size = 1").join(above, "tree")
        if paths is None:
            paths = last
            continue
        parents = paths.select("tree", F.col("at").alias("parent"), F.col("path"))
        under = level.where("size > 1").withColumn("parent", F.floor(F.col("at") / fanout))
        under = under.join(parents, ["tree", "parent"]).drop("parent").withColumn("path", F.concat(step, "path"))
        paths = last.unionByName(under)
    return paths


def fold(start: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    def up(own: Column, step: Column) -> Column:
        left = F.slice(step["others"], F.lit(1), step["slot"])
        right = F.slice(step["others"], step["slot"] + 1, F.size(step["others"]))
        return digest(_joined(left), as_text(own), _joined(right))

    return F.aggregate(path, start, up)


def manifest(docs: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """One row for each document with its leaf, its source's root, the root of all and a proof.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, each of
    which may be null; other columns don't count.  Leaves go by ``doc_id`` within a
    source (null first), and equal ``doc_id``s by their digests.  Repeated rows are
    leaves of their own.  Documents without a source form a tree too, and come first.
    ``received`` names a column of ``docs`` with the text to verify, ``text`` if not
    given.  No documents give no rows.

    Returns ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, ``path`` (slot and
    siblings for each level), ``folded_root`` (from the received text and the path)
    and ``verified`` (whether that is the root).
    """
    fields = [F.col(x) for x in FIELDS]
    leaves = docs.select(
        "doc_id", "source", leaf(fields).alias("digest"), (leaf([*fields[:-1], F.col(received)]) if received else leaf(fields)).alias("received"),
        # Null comes first, before the empty name.
        F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")).alias("tree"), F.monotonically_increasing_id().alias("row"),
    )
    trees = levels(numbered(stored(leaves, "leaves"), "tree", ["doc_id", "digest", "row"]).drop("row"))
    sources = stored(tops(trees), "subroots").select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = levels(numbered(sources, "tree", ["of"]))
    start = upper[0].select("tree").distinct().withColumn("path", F.array().cast("array<struct<slot:int,others:array<binary>>>"))
    above = with_paths(upper, start).join(tops(upper).select("tree", F.col("digest").alias("root")), "tree")
    above = stored(above.select(F.col("of").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "above")
    found = with_paths(trees, above.select("tree", "path")).join(above.drop("path"), "tree")
    folded = F.col("folded")
    return found.withColumn("folded", fold(F.col("received"), F.col("path"))).select(
        "doc_id", "source", as_text(F.col("digest")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"), as_text(F.col("root")).alias("root"),
        "path", as_text(folded).alias("folded_root"), (folded == F.col("root")).alias("verified"),
    )


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, verified against copies some of which have lost their line breaks.

    Documents whose ``doc_id`` has an even CRC-32 are verified without their line
    breaks.  The proof is given by the digest of its siblings.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    docs = docs.withColumn("received", F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    proof = F.sha2(F.array_join(F.transform("path", lambda x: _joined(x["others"])), ""), 256)
    return manifest(docs, "received").select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
