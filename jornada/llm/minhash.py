"""MinHash signatures of shingle sets, by circulant permutations.

One permutation gives every shingle a place on a circle of 2**32 places.  A
second one orders the places; turned by k places, it gives the k-th coordinate.
So two permutations stand for as many as a signature needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.llm import words as W

#: Sets with a similarity of 0.75 share no band with a probability of 5 in a million.
BANDS, ROWS = 32, 4


def _permute(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` minima for each set; set i's hashes begin at ``starts[i]``, and none is empty."""
    places = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), size), np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat(_permute(places + np.uint32(k)), starts)
    return out


def bands(signature: np.ndarray, n_bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One number for each band of each signature; the same in different bands means nothing."""
    s = signature.reshape(len(signature), n_bands, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), s.shape[:2]).copy()
    for k in range(rows):
        out = W.mix(out * np.uint64(0x9E3779B97F4A7C15) + s[:, :, k])
    return out.view(np.int64)


def parity(signature: np.ndarray) -> np.ndarray:
    """The last bit of each of 128 coordinates, as two 64-bit numbers.

    The bits of two sets differ in about 64 places less 64 times their similarity.
    """
    return np.packbits((signature[:, :128] & 1).astype(np.uint8), axis=1).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and ``bits`` of each row's ``text``.

    A text without words has no key and no bands.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in W.slices(batch.column("text")):
                hashes, first = W.shingles(W.split(data, offsets))
                sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
                full = np.flatnonzero(np.diff(first))
                found: list = [None] * len(sets)
                bits: list = [None] * len(sets)
                if len(full):
                    signature = signatures(hashes, first[full])
                    for i, x, y in zip(full, bands(signature), parity(signature), strict=True):
                        found[i], bits[i] = x, y
                keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (found, bits))],
                    names=["doc_id", "n_shingles", "set_key", "bands", "bits"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>")
