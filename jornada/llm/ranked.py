"""Ranked lexical search of many items at once, pipelined over the owners of terms.

Documents are indexed in blocks.  Terms belong to owners by how rare they are.
For each block, a bundle of items visits one owner after the other, the one
with the rarest terms first, and takes along what its documents have scored so
far.  An owner adds the scores of its terms.  Documents that can't reach an
item's best ones any more, whatever the owners still ahead add, are left behind.
The last owner hands on each block's best documents for the final selection.
All scores are integers, so the order in which they are added doesn't matter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.tables import stored

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares of the documents; an owner has the terms that occur in more than the last owner's share, up to its own.
OWNERS = (0.002, 0.01, 0.05, 1.0)
#: Items that travel together.
BUNDLE = 256
#: A block of the index ends with this many documents or entries.
BLOCK_DOCS, BLOCK_ENTRIES = 1 << 14, 1 << 21
#: Bits that mark the terms of the items (1 MB); a term that shares a bit with one is sorted out by the join.
MARKS = 1 << 23


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``repeats`` of each item; equal rows count once."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = items.select("item_id", "text").distinct().select("item_id", F.explode(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))).alias("term"))
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _mark(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(MARKS - 1)).astype(np.int64)


def marks(terms: DataFrame) -> np.ndarray:
    """A bit for each term, in a field of a fixed size however many terms there are."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS, bool)
        for batch in batches:
            for _, _, data, offsets in W.slices(batch.column("term")):
                bits[_mark(W.split(data, offsets, between=W.PUNCTUATION).hashes)] = True
        at = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(np.int64(1), at & 63))], names=["word", "bits"])

    found = terms.select("term").distinct().mapInArrow(marked, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(MARKS >> 6, np.int64)
    out[found.word] = found.bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The marked terms of the documents, by blocks of documents.

    A row has a ``block``, a ``term``, ``places`` (of the documents in the block)
    and ``counts`` (the term's occurrences in each), packed as little-endian
    numbers, ``n_docs`` and ``most``, the highest count.  One row of each block has
    no term: its ``places`` are the ``doc_id``s, its ``counts`` their numbers of
    terms; ``n_docs`` have a term at all, and ``most`` is the sum of the counts.
    """

    most_docs, most_entries = BLOCK_DOCS, BLOCK_ENTRIES

    class Block:
        def __init__(self, number: int):
            self.number, self.n, self.size, self.names, self.ids, self.lengths, self.entries = number, 0, 0, {}, [], [], []

        def add(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
            words = W.split(data, offsets, between=W.PUNCTUATION)
            lengths = np.diff(words.first)
            at = np.flatnonzero(wanted[_mark(words.hashes)])
            if len(at):
                hashes, which, term = np.unique(words.hashes[at], return_index=True, return_inverse=True)
                own = np.repeat(np.arange(len(ids)), lengths)[at]
                pairs, counts = np.unique(own * len(hashes) + term, return_counts=True)
                self.entries.append((hashes[pairs % len(hashes)], self.n + pairs // len(hashes), counts))
                raw = data.tobytes()
                for h, i in zip(hashes.tolist(), at[which].tolist(), strict=True):
                    if h not in self.names:
                        self.names[h] = raw[words.starts[i] : words.ends[i]].decode().translate(_LOWER)
                self.size += len(pairs)
            self.ids.append(ids)
            self.lengths.append(lengths)
            self.n += len(ids)

        def rows(self) -> pa.RecordBatch:
            lengths = np.concatenate(self.lengths)
            rows = [(None, np.concatenate(self.ids).astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), int((lengths > 0).sum()), int(lengths.sum()))]
            if self.entries:
                hashes, places, counts = (np.concatenate(x) for x in zip(*self.entries, strict=True))
                order = np.argsort(hashes, kind="stable")
                terms, first = np.unique(hashes[order], return_index=True)
                for h, at in zip(terms.tolist(), np.split(order, first[1:]), strict=True):
                    rows.append((self.names[h], places[at].astype("<u4").tobytes(), counts[at].astype("<u4").tobytes(), len(at), int(counts[at].max())))
            return pa.RecordBatch.from_pylist([dict(zip(_INDEX.names, (self.number, *x), strict=True)) for x in rows], _INDEX)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row, end, data, offsets in W.slices(batch.column("text")):
                block.add(batch.column("doc_id").slice(row, end - row).to_numpy(zero_copy_only=False), data, offsets)
                if block.n >= most_docs or block.size >= most_entries:
                    yield block.rows()
                    block = Block(block.number + 1)
        if block.n:
            yield block.rows()

    columns = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(indexed, "block long, term string, places binary, counts binary, n_docs long, most long")


_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX = pa.schema([("block", pa.int64()), ("term", pa.string()), ("places", pa.binary()), ("counts", pa.binary()), ("n_docs", pa.int64()), ("most", pa.int64())])
_CARRIED = "block long, bundle int, item_id long, places binary, scores binary"


def _owner(n: int, total: int, k: int):
    """What an owner does with a block's bundle of items, given the numbers of documents and of all terms.

    It adds the scores of its terms, then leaves behind the documents that more
    than ``k`` others outscore already, whatever the owners ahead may add.
    """

    def visit(carried: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
        if terms.term.isna().all():
            return carried
        lengths = np.frombuffer(terms.counts[terms.term.isna()].iloc[0], "<i8")
        m = 25 + (75 * lengths * n) // total
        so_far = {row.item_id: (row.places, row.scores) for row in carried.itertuples()}
        block, bundle = int(terms.block.iloc[0]), int(terms.bundle.iloc[0])
        added: dict[int, list] = {}
        ahead: dict[int, int] = {}
        for term in terms[terms.term.notna()].itertuples():
            places, counts = np.frombuffer(term.places, "<u4"), np.frombuffer(term.counts, "<u4").astype(np.int64)
            scores = int(term.weight) * ((1_000_000_000 * counts) // (1000 * counts + 8 * m[places]))
            for item in term.items:
                added.setdefault(item["item_id"], []).append((places, scores * item["repeats"]))
                ahead[item["item_id"]] = item["ahead"]
        out = [(block, bundle, item, *so_far[item]) for item in so_far.keys() - added.keys()]
        for item, parts in added.items():
            score = np.zeros(len(lengths), np.int64)
            if item in so_far:
                score[np.frombuffer(so_far[item][0], "<u4")] = np.frombuffer(so_far[item][1], "<i8")
            for places, scores in parts:
                score[places] += scores
            places = np.flatnonzero(score)
            if len(places) > k:
                bar = np.partition(score[places], len(places) - k)[len(places) - k]
                places = places[score[places] + ahead[item] >= bar]
            out.append((block, bundle, item, places.astype("<u4").tobytes(), score[places].astype("<i8").tobytes()))
        return pd.DataFrame(out, columns=["block", "bundle", "item_id", "places", "scores"])

    return visit


def _named(carried: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """One row for each document that is left, with its ``doc_id``."""
    if carried.empty:
        return pd.DataFrame({"item_id": [], "doc_id": [], "score": []})
    ids = np.frombuffer(block.places.iloc[0], "<i8")
    places = [np.frombuffer(x, "<u4") for x in carried.places]
    return pd.DataFrame({
        "item_id": np.repeat(carried.item_id.to_numpy(), [len(x) for x in places]), "doc_id": ids[np.concatenate(places)],
        "score": np.concatenate([np.frombuffer(x, "<i8") for x in carried.scores]),
    })


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, equal scores by ``doc_id``.

    Documents have ``doc_id`` and ``text``, items ``item_id`` and ``text``.  Terms are
    runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  A term
    counts more the fewer documents have it, the more often it occurs in one and
    the shorter that is.  Rows without an id take no part.  Repeated documents are
    ranked one by one, repeated items count once, and rows of one ``item_id`` with
    different texts are one item.  Without documents or items there are no rows.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    wanted = stored(item_terms(items.where("item_id IS NOT NULL")), "item_terms")
    blocks = stored(index(docs, marks(wanted)), "index")
    heads = blocks.where("term IS NULL")
    n, total = (int(x or 0) for x in heads.agg(F.sum("n_docs"), F.sum("most")).first())

    terms = blocks.where("term IS NOT NULL").join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"), F.max("most").alias("most"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n).cast("int") for share in OWNERS[:-1])
    terms = terms.select("term", weight.alias("weight"), owner.alias("owner"), "most")
    n_bundles = 1 + wanted.select("item_id").distinct().count() // BUNDLE
    # The most that a term can add to a document: as often as it ever occurs, in the shortest one.
    best = F.col("repeats") * F.col("weight") * F.expr("(1000000000 * most) div (1000 * most + 200)")
    later = Window.partitionBy("item_id").orderBy(F.desc("owner")).rangeBetween(Window.unboundedPreceding, -1)
    of_items = wanted.join(terms, "term").withColumn("ahead", F.coalesce(F.sum(best).over(later), F.lit(0)))
    of_items = of_items.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(n_bundles)).cast("int"))
    of_items = of_items.groupBy("bundle", "owner", "term", "weight").agg(F.collect_list(F.struct("item_id", "repeats", "ahead")).alias("items"))
    of_items = stored(of_items, "terms")

    key = ["block", "bundle"]
    columns = ["block", "bundle", "term", "places", "counts", "weight", "items"]
    every = F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle")
    heads = heads.select("block", every, "term", "places", "counts", F.lit(0).cast("long").alias("weight"), F.lit(None).cast(of_items.schema["items"].dataType).alias("items"))
    carried = spark.createDataFrame([], _CARRIED)
    for i in range(len(OWNERS)):
        owned = blocks.join(of_items.where(F.col("owner") == i), "term").select(columns)
        carried = carried.groupBy(key).cogroup(owned.union(heads).groupBy(key)).applyInPandas(_owner(n, total, k), _CARRIED)
    found = carried.groupBy(key).cogroup(heads.groupBy(key)).applyInPandas(_named, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{source_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return search(docs, items)
