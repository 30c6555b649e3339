"""Words and shingles of text batches, as numpy arrays.

Texts arrive as Arrow string columns.  They are handled in slices of about a
megabyte of UTF-8, so memory stays bounded however many rows a batch has; a
single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_rng = np.random.Generator(np.random.PCG64(20240101))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII other than letters and digits: what lies between the terms of a search.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
#: A random number per byte; in the second table A-Z count as a-z.
EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(max(n - 1, 0), base))))


_power = {"up": _powers(_BASE, SLICE_BYTES), "down": _powers(_INVERSE, SLICE_BYTES)}


def _table(kind: str, n: int) -> np.ndarray:
    if len(_power[kind]) < n:
        return _powers(_BASE if kind == "up" else _INVERSE, n)
    return _power[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, UTF-8 bytes, offsets) of about ``size`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_runs(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next; bytes whose number is 0 don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(data)
    return mix(np.add.reduceat(table[data] * _table("up", n)[:n], starts) * _table("down", n)[starts])


class Memo:
    """Computes something for each different run of bytes and remembers it.

    ``compute`` gets a list of runs and returns all their values in a row and
    where each run's begin.  The table of known runs has a fixed size: a run
    that takes another's place makes that one be computed again.
    """

    SLOTS = 1 << 20
    RUNS = 1_500_000

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.compute = compute
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(self.SLOTS, np.uint64)
        self.hashes[0] = 1
        self.slot = np.zeros(self.SLOTS, np.int64)
        self.values, self.first = self.compute([])

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each run i, where ``first`` has the place of its ``values``."""
        if len(self.first) > self.RUNS:
            self.clear()
        place = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        which = self.slot[place]
        new = np.flatnonzero(self.hashes[place] != hashes)
        if len(new):
            different, at, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            at, n = new[at], len(self.first) - 1
            raw = data.tobytes()
            values, first = self.compute([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            self.values = np.concatenate((self.values, values))
            self.first = np.concatenate((self.first, first[1:] + self.first[-1]))
            which[new] = n + inverse
            self.hashes[place[at]] = different
            self.slot[place[at]] = n + np.arange(len(at))
        return which


def gather(values: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[first[i]:first[i + 1]]`` for each i of ``which`` in a row, and where each begins."""
    length = np.diff(first)[which]
    begins = np.concatenate(([0], np.cumsum(length)))
    return values[np.arange(begins[-1]) + np.repeat(first[which] - begins[:-1], length)], begins


def split(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = FOLDED, between: np.ndarray = _SPACE) -> Words:
    """Words are runs of bytes other than those of ``between``: space and \\x09-\\x0D if not given."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = hash_runs(data, starts, np.where(between, np.uint64(0), table))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def shingles(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    count = np.diff(words.first)
    have = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    first = np.concatenate(([0], np.cumsum(have)))
    h = words.hashes
    if not len(h):
        return np.zeros(0, np.uint64), first
    padded = np.concatenate((h, np.zeros(width - 1, np.uint64)))
    rolled = np.zeros(len(h), np.uint64)
    for i in range(width):
        rolled = rolled * _BASE + padded[i : i + len(h)]
    at = np.arange(first[-1]) - np.repeat(first[:-1], have) + np.repeat(words.first[:-1], have)
    out = rolled[at]
    short = np.flatnonzero((count > 0) & (count < width))
    whole = count[short].astype(np.uint64)
    for i in range(width - 1):
        at = np.minimum(words.first[short] + i, len(h) - 1)
        whole = np.where(i < count[short], whole * _BASE + h[at], whole)
    out[first[short]] = whole
    return mix(out), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingles(split(data, offsets))
    return [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
