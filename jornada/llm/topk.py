"""Exact nearest vectors by inner product, score at a time.

Each task indexes a block of vectors.  For every dimension, the vectors with
nearly the same component form a segment.  A query takes the segments in order
of falling impact (its own component times theirs) and adds them to the
vectors' scores.  It stops only when the impacts left cannot bring any other
vector into the result; those that still can are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.tables import stored

LEVELS = 64
BLOCK = 1 << 14
QUERIES = 256
_STEPS = 12


class ImpactIndex:
    """Vectors of integers by dimension and level of their components."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, d = vectors.shape
        low, high = vectors.min(0), vectors.max(0)
        width = np.maximum(1, -(-(high - low + 1) // LEVELS))
        level = (vectors - low) // width
        segment = (np.arange(d) * LEVELS + level).T.ravel()
        order = np.argsort(segment, kind="stable")
        self.members = np.tile(np.arange(n), d)[order]
        self.first = np.searchsorted(segment[order], np.arange(d * LEVELS + 1))
        self.low = low[:, None] + np.arange(LEVELS) * width[:, None]
        self.high = np.minimum(self.low + width[:, None] - 1, high[:, None])

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that can be among the ``k`` best, ties included, and their exact scores."""
        n, d = self.vectors.shape
        least = np.minimum(query[:, None] * self.low, query[:, None] * self.high)
        most = np.maximum(query[:, None] * self.low, query[:, None] * self.high)
        full = np.diff(self.first).reshape(d, LEVELS) > 0
        floor = np.where(full, least, np.iinfo(np.int64).max).min(1)
        impact = np.where(full, most - floor[:, None], -1)
        order = np.argsort(-impact.ravel(), kind="stable")[: full.sum()]
        # Each score lies between ``lower`` and ``upper``: what is known, and the most that the rest can add.
        lower, slack = np.full(n, floor.sum()), np.zeros(n, np.int64)
        open_most = np.where(full, most - floor[:, None], 0)
        left = np.tile(open_most.max(1), (n, 1)).sum(1) if n else lower
        best_left = open_most.max(1)
        for chunk in np.array_split(order, _STEPS):
            who, begins = W.gather(self.members, self.first, chunk)
            dim, level, n_each = chunk // LEVELS, chunk % LEVELS, np.diff(begins)
            np.add.at(lower, who, np.repeat(least[dim, level] - floor[dim], n_each))
            np.add.at(slack, who, np.repeat(most[dim, level] - least[dim, level], n_each))
            np.subtract.at(left, who, np.repeat(best_left[dim], n_each))
            upper = lower + slack + left
            bar = np.partition(lower, n - k)[n - k] if n > k else np.iinfo(np.int64).min
            rows = np.flatnonzero(upper >= bar)
            if len(rows) <= max(4 * k, n // 50):
                break
        return rows, self.vectors[rows] @ query


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    Both have ``vec_id`` and ``v``, an array of integers; queries and vectors of
    other lengths than most don't meet.  Ties go to the smaller ``vec_id``.  A repeated
    query is asked once (with the least of its vectors), a repeated vector is ranked
    once for each row.  Other columns don't matter, and no vectors or queries give no rows.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    vectors, queries = stored(vectors.select("vec_id", "v", F.size("v").alias("d")), "vectors"), stored(queries.select("vec_id", "v", F.size("v").alias("d")), "queries")
    n_blocks, n_sets = 1 + vectors.count() // BLOCK, 1 + queries.count() // QUERIES
    own = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    x = vectors.select("d", own(n_blocks).alias("block"), each(n_sets).alias("part"), "vec_id", "v")
    y = queries.select("d", each(n_blocks).alias("block"), own(n_sets).alias("part"), "vec_id", "v")

    def search(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(x) and len(y):
            ids, index = x.vec_id.to_numpy(), ImpactIndex(np.stack(x.v).astype(np.int64))
            for query_id, v in zip(y.vec_id, y.v, strict=True):
                copies = int((ids == query_id).sum())
                rows, scores = index.top(v.astype(np.int64), k + copies)
                rows, scores = rows[ids[rows] != query_id], scores[ids[rows] != query_id]
                best = np.lexsort((ids[rows], -scores))[:k]
                found += [(query_id, ids[rows[i]], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["d", "block", "part"]
    found = x.groupBy(key).cogroup(y.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``: floor(256 x) of each component; vectors that lack a finite component are left out."""
    v = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)).select("vec_id", v.alias("v"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others."""
    vectors = integer_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
