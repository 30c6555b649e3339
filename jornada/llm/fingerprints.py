"""Document fingerprints from closed syncmers.

A k-mer is chosen if the smallest of the s-mers inside it is its first or its
last.  That depends on the k-mer alone, so an edit changes only the anchors it
touches, and equal passages have equal anchors wherever they stand.  All
anchors are kept with their places.  Texts are compared by the anchors they have
in the same order, and a digest of the whole list is written as the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W

K, S = 20, 5


def _s_mers(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``S`` bytes at each place."""
    x = np.zeros(max(len(data) - S + 1, 0), np.uint64)
    for i in range(S):
        x = x * np.uint64(0x100000001B3) + data[i : i + len(x)]
    return (W.mix(x) >> np.uint64(32)).astype(np.uint32)


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the closed syncmers of a run of bytes."""
    x = _s_mers(data)
    width = K - S + 1
    if len(x) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low, step = x, 1
    while 2 * step < width:  # minima of 2, 4, 8 ... neighbours
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    n = len(x) - width + 1
    low = np.minimum(low[:n], low[width - step : width - step + n])
    at = np.flatnonzero((x[:n] == low) | (x[width - 1 :] == low))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(0, K, S):
        hashes = W.mix(hashes + x[at + i])
    return at, hashes


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """Each text's anchors in order: rows of the byte where one begins, and its hash.  A text without anchors is its own."""
    out = []
    for _, _, data, offsets in W.slices(column):
        at, hashes = syncmers(data)
        inside = at + K <= offsets[np.searchsorted(offsets, at, "right")]
        at, hashes = at[inside], hashes[inside]
        first = np.searchsorted(at, offsets)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            own = np.column_stack(((at[a:b] - offsets[i]).astype(np.uint64), hashes[a:b]))
            if a == b and offsets[i] < offsets[i + 1]:
                raw = data[offsets[i] : offsets[i + 1]].tobytes()
                own = np.array([[0, int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest())]], np.uint64)
            out.append(own)
    return out


def in_order(a: np.ndarray, b: np.ndarray) -> int:
    """The most values that two sequences have in common in the same order."""
    n = min(len(a), len(b))
    start = int(np.argmin(np.append(a[:n] == b[:n], False)))
    a, b = a[start:].tolist(), b[start:].tolist()
    both = set(a).intersection(b)
    if not both:
        return start
    a, b = [x for x in a if x in both], [x for x in b if x in both]
    # Each bit is a place in b; a bit turns 0 where the longest match grows by one.
    places: dict[int, int] = {}
    for i, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << i
    every = row = (1 << len(b)) - 1
    for x in a:
        met = row & places[x]
        row = (row + met | row - met) & every
    return start + len(b) - row.bit_count()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of anchors that two texts have in common in order of place; empty ones are equal."""
    return 2 * in_order(a[:, 1], b[:, 1]) / (len(a) + len(b)) if len(a) or len(b) else 1.0


def write(fingerprint: np.ndarray) -> str:
    """A digest of all anchors and their places; empty for an empty text."""
    return hashlib.sha256(fingerprint.astype(">u8").tobytes()).hexdigest() if len(fingerprint) else ""


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Deals ``doc_id`` and ``text`` out by falling ``doc_id``; ``first`` marks rows lent by the next part.

    Parts are ranges of ids, sorted inside.  Each part also gets a copy of the
    row that follows its last one, so no task needs another's rows.  The last
    part gets the very first row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds and one id for each part: both as many as there are parts.
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else None
    bounds = sorted(set(bounds or []))
    below = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    rows = docs.withColumn("part", F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(len(bounds) - below))
    heads = {r["part"]: r["head"] for r in rows.groupBy("part").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads)
    if not order:
        return rows.withColumn("lent", F.lit(False))
    known = F.create_map(*(F.lit(x) for i, p in enumerate(order) for x in (p, i)))[F.col("part")]
    head = F.array(*(F.lit(heads[p]).cast("long") for p in order))[known]
    rows = rows.withColumn("part", known)
    lent = F.when(F.col("doc_id").eqNullSafe(head), F.pmod(known - 1, F.lit(len(order))))
    own, copy = F.struct(F.col("part"), F.lit(False).alias("lent")), F.struct(lent.alias("part"), F.lit(True).alias("lent"))
    to = F.explode(F.when(lent.isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to")
    dealt = rows.select("doc_id", "text", to).select("doc_id", "text", "to.part", "to.lent")
    return dealt.repartitionById(len(order), "part").sortWithinPartitions("part", "lent", F.desc_nulls_last("doc_id"), "text")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text ends with the beginning of the next document (by falling
    ``doc_id``, after the last the first) in place of its own second half.
    Null texts are empty; rows without ``doc_id`` come last, and repeated rows
    follow each other.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = [] if last is None else [last]
            rows += zip(*(batch.column(i).to_pylist() for i in range(4)), fingerprints(batch.column(1)), strict=True)
            pairs = [(x, y) for x, y in zip(rows, rows[1:]) if x[2] == y[2] and not x[3]]
            last = rows[-1] if rows else None
            edited = [x[1][: len(x[1]) - len(x[1]) // 2] + y[1][: len(x[1]) // 2] for x, y in pairs]
            out = [
                (x[0], len(x[1]), hashlib.sha256(text.encode("utf-8", "replace")).hexdigest(), write(x[4]), write(new), likeness(x[4], new), likeness(x[4], y[4]))
                for (x, y), text, new in zip(pairs, edited, fingerprints(pa.array(edited, pa.string())), strict=True)
            ]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with its edited text and the next document."""
    return compare_edited(spark.read.parquet(f"{source_dir}/documents.parquet"))
