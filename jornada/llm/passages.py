"""Passages that documents share, found by compact windows.

Each of a few hash functions gives every five-word shingle a value.  The
smallest value of a stretch of text is its signature, and the stretches with
the same smallest shingle form one compact window, a node of the Cartesian tree
over the values.  Only nodes wide enough for a passage matter, about two for
each passage length.  A first pass over the texts finds the signatures that
several documents have, a second one keeps their windows.

Documents are compared with the earliest one that has a signature, which settles
all copies of a common passage at once.  That one may hold only a part of what
two later documents share, such as a common line.  So windows that no passage
found covers get finer signatures, which also tell what stands at some distance,
and are compared with the earliest document that has those: first half a passage
away, then at both ends of each stretch as long as a passage.  The work stays in
proportion to the windows, however many documents have a line in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.tables import sent, stored

WORDS = 50
HASHES = 4
#: Two stretches with this share of each one's shingles in common have a Jaccard similarity of 0.75.
_ALIKE, _OF = 6, 7
#: A signature with more than this share of all windows has them dealt to so many tasks.
_HOT, _PARTS = 1 / 1000, 100


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` neighbours."""
    n, step = len(x) - width + 1, 1
    while 2 * step <= width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return pick(x[:n], x[width - step : width - step + n])


def cartesian_extents(values: list[int]) -> tuple[list[int], list[int]]:
    """For each value, the index of the nearest smaller one on its left (-1: none) and right (their number: none)."""
    left, right, path = [-1] * len(values), [len(values)] * len(values), []
    for i, value in enumerate(values):
        while path and values[path[-1]] > value:
            right[path.pop()] = i
        if path:
            left[i] = path[-1]
        path.append(i)
    return left, right


def compact_windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of shingles that are the smallest of some ``width`` neighbours, and how far their windows reach.

    Text i has the values ``first[i]:first[i + 1]``.  A wide node's parents are
    wider, so the nearest smaller values are among the places kept.  Windows are
    cut to what a passage of ``width`` shingles through the place can cover.
    """
    if len(values) < width:
        return (np.zeros(0, np.int64),) * 3
    low = _slide(values, width, np.minimum)
    ends = first[np.searchsorted(first, np.arange(len(low)), "right")]
    low[np.arange(len(low)) + width > ends] = 0
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate((pad, low, pad)), width, np.maximum) == values)
    # Words repeated without end have equal shingles in a row; one for each passage length will do.
    new = np.append(True, values[1:] != values[:-1])
    begins = np.flatnonzero(new)
    at = at[(at - begins[np.searchsorted(begins, at, "right") - 1]) % width == 0]
    text = np.searchsorted(first, at, "right") - 1
    # A value below all others between two texts keeps their trees apart.
    places = np.insert(at, np.flatnonzero(np.diff(text)) + 1, -1)
    left, right = cartesian_extents([0 if p < 0 else v for p, v in zip(places.tolist(), values[places].tolist(), strict=True)])
    real = places >= 0
    bounds = np.append(places, -1)
    left, right = bounds[np.array(left, np.int64)[real]], bounds[np.array(right, np.int64)[real]]
    start = np.maximum(np.maximum(np.where(left < 0, 0, left + 1), first[text]), at - width + 1)
    end = np.minimum(np.minimum(np.where(right < 0, len(values), right), first[text + 1]), at + width)
    return at, start, end


def windows(docs: DataFrame, n_words: int = WORDS) -> DataFrame:
    """``key`` (hash function and signature), ``doc_id``, where the signature is (``at``), and the text around it.

    ``start`` and ``end`` leave room for a passage on either side of the window, as an edit may cut that short.
    """
    names = ["key", "doc_id", "at", "start", "end"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, _, data, offsets in W.slices(batch.column("text")):
                words = W.split(data, offsets)
                hashes, first = W.shingles(words)
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                for k in range(HASHES):
                    values = W.mix(hashes + np.uint64(k)) | np.uint64(1)
                    at, start, end = compact_windows(values, first, n_words - W.SHINGLE_WORDS + 1)
                    text = np.searchsorted(first, at, "right") - 1
                    word = words.first[text] - first[text]  # from shingles to words
                    begin = letters[offsets[text]]
                    low = np.maximum(word + start - n_words, words.first[text])
                    high = np.minimum(word + end + W.SHINGLE_WORDS - 1 + n_words, words.first[text + 1]) - 1
                    places = letters[words.starts[word + at]], letters[words.starts[low]], letters[words.ends[high]]
                    columns = [((values[at] & ~np.uint64(3)) | np.uint64(k)).view(np.int64), ids[row + text], *((x - begin).astype(np.int32) for x in places)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    return rows.mapInArrow(find, "key long, doc_id long, at int, start int, end int")


def _stretches(alike: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where ``least`` neighbours or more are nearly all true, as long as possible."""
    true = np.flatnonzero(alike)
    if _OF * len(true) < _ALIKE * least:
        return []
    score = np.concatenate(([0], np.cumsum(np.where(alike, _OF - _ALIKE, -_ALIKE))))
    # The last end whose score is not below that of the start.
    best = np.maximum.accumulate(score[true + 1][::-1])[::-1]
    ends = true[np.searchsorted(-best, -score[true], "right") - 1] + 1
    long = ends - true >= least
    starts, ends = true[long], np.maximum.accumulate(ends[long])
    if not len(starts):
        return []
    new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return list(zip(starts[np.append(0, new)].tolist(), ends[np.append(new - 1, len(ends) - 1)].tolist(), strict=True))


def _shingles(words: np.ndarray) -> np.ndarray:
    n = max(len(words) - W.SHINGLE_WORDS + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(W.SHINGLE_WORDS):
        out = W.mix(out + words[i : i + n])
    return out


def _beyond(a: np.ndarray, b: np.ndarray) -> int:
    """How many words of ``a`` still belong to a passage that ended before both: one edit, then equal words, too few for a shingle."""
    most = 0
    for i, j in ((1, 1), (1, 0), (0, 1)):
        x, y = a[i : i + W.SHINGLE_WORDS - 1], b[j : j + W.SHINGLE_WORDS - 1]
        n = min(len(x), len(y))
        equal = int(np.argmin(np.append(x[:n] == y[:n], False)))
        most = max(most, i + equal if equal else 0)
    return most


def same_words(a: np.ndarray, b: np.ndarray, n_words: int) -> list[tuple[int, int]]:
    """Stretches of ``a``, of ``n_words`` or more, that ``b`` has too, but for changed, added or missing words.

    Three quarters of all the shingles of both stretches are alike, wherever edits have moved them.
    """
    x, y = _shingles(a), _shingles(b)
    least = _ALIKE * (n_words - W.SHINGLE_WORDS + 1) // _OF
    out = set()
    for start, end in _stretches(np.isin(x, y), least):
        for low, high in _stretches(np.isin(y, x[start:end]), least):
            for i, j in _stretches(np.isin(x[start:end], y[low:high]), least):
                i, j = start + i, start + j
                before, after = np.flatnonzero(y[low:high] == x[i])[0] + low, np.flatnonzero(y[low:high] == x[j - 1])[-1] + low + W.SHINGLE_WORDS
                j += W.SHINGLE_WORDS - 1
                i, j = i - _beyond(a[:i][::-1], b[:before][::-1]), j + _beyond(a[j:], b[after:])
                if j - i >= n_words:
                    out.add((i, j))
    return sorted(out)


def _compared(docs: DataFrame, places: DataFrame, n_words: int) -> DataFrame:
    """The passages of ``doc_id`` that ``source_id`` has too, between the places given for each pair."""
    # Only the passages travel, not the texts around them.
    texts, n = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), places.count()
    pair = ["doc_id", "source_id"]
    part = lambda text, start, end: F.col(text).substr(F.col(start) + 1, F.col(end) - F.col(start)).alias(text)
    own = texts.join(sent(places.select(*pair, "start", "end"), n), "doc_id").select(*pair, "start", part("text", "start", "end"))
    theirs = texts.toDF("source_id", "s_text").join(sent(places.select(*pair, "s_start", "s_end"), n), "source_id").select(*pair, part("s_text", "s_start", "s_end"))

    least = _ALIKE * (n_words - W.SHINGLE_WORDS + 1) // _OF

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            x, out = x[_OF * _in_common(x.text, x.s_text) >= _ALIKE * least], []
            for doc, source, begin, (own, starts, ends), (other, _, _) in zip(x.doc_id, x.source_id, x.start, _words(x.text), _words(x.s_text), strict=True):
                out += [(doc, begin + starts[i], begin + ends[j - 1], source) for i, j in same_words(own, other, n_words)]
            yield pd.DataFrame(out, columns=["doc_id", "start", "end", "source_id"])

    both = own.join(theirs, pair).select(*pair, "start", "text", "s_text")
    return stored(both.mapInPandas(compare, "doc_id long, start long, end long, source_id long"), "passages")


def _hull(places: DataFrame) -> DataFrame:
    ends = [F.min("start").alias("start"), F.max("end").alias("end"), F.min("s_start").alias("s_start"), F.max("s_end").alias("s_end")]
    return places.groupBy("doc_id", "source_id").agg(*ends)


def _joined(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``keys``, a stored table of signatures with ``n``, the most rows each may have.

    It is a sorted join at every size.  The few signatures with a large share of
    all rows are marked beforehand, and their rows spread over many tasks.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > total * _HOT  # true for fewer than 1 / _HOT signatures
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id", "at"), F.lit(_PARTS)).cast("int")).otherwise(0)
    rows = rows.join(F.broadcast(keys.where(hot).select("key", F.lit(True).alias("hot"))), "key", "left").withColumn("part", part).drop("hot")
    parts = F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(_PARTS - 1))).otherwise(F.array(F.lit(0))))
    return rows.join(keys.withColumn("part", parts).hint("merge"), ["key", "part"]).drop("part")


def finer_windows(docs: DataFrame, places: DataFrame, pairs: list[tuple[int, int]], reach: int) -> DataFrame:
    """The windows of ``places`` under finer signatures, one for each of the ``pairs`` that lies in the text.

    A pair names two shingles by their distance from the window's own; the three
    make up the signature.  ``around`` is equal for windows with the same shingles
    up to ``reach`` on either side.
    """
    n = places.count()
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "start", "end", "open")).alias("windows"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sent(by_doc, n), "doc_id")
    names = ["key", "doc_id", "at", "start", "end", "open", "around"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in W.slices(batch.column("text")):
                lists = batch.column("windows").slice(row, end - row)
                text = np.repeat(np.arange(end - row), lists.value_lengths().to_numpy())
                ids = batch.column("doc_id").slice(row, end - row).to_numpy()[text]
                at, *others = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                words = W.split(data, offsets)
                hashes, first = W.shingles(words)
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                place = np.searchsorted(letters[words.starts], letters[offsets[text]] + at) - words.first[text] + first[text]
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(hashes))))
                around = sums[np.minimum(place + reach + 1, first[text + 1])] - sums[np.maximum(place - reach, first[text])]
                columns = ids, at, *others, around.view(np.int64)
                for i, j in pairs:
                    inside = (place + i >= first[text]) & (place + j < first[text + 1])
                    own = place[inside]
                    key = W.mix(W.mix(W.mix(hashes[own + i]) + hashes[own]) + hashes[own + j]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), *(pa.array(x[inside]) for x in columns)], names=names)

    return texts.select("doc_id", "text", "windows").mapInArrow(find, "key long, doc_id long, at int, start int, end int, open boolean, around long")


def _still_open(hits: DataFrame, found: DataFrame) -> DataFrame:
    """Windows that no passage found covers (``open``), and those of earlier documents with the same signature.

    Of the latter, one is enough where several have the same text ``around``.
    """
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    covered = F.exists("spans", lambda s: (s["start"] <= F.col("at")) & (F.col("at") < s["end"]))
    # The earliest document has been compared with all others.
    rest = hits.where("doc_id != source_id").join(spans, "doc_id", "left")
    around = F.col("around") if "around" in hits.columns else F.xxhash64("doc_id", "at").alias("around")
    rest = stored(rest.select("key", "doc_id", "at", "start", "end", around, (F.col("open") & ~F.coalesce(covered, F.lit(False))).alias("open")), "rest")
    keys = rest.groupBy("key").agg(F.min("doc_id").alias("first"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last"), F.count("*").alias("n"))
    rest = _joined(rest, stored(keys.where("first < last").drop("first"), "signatures")).where("doc_id <= last")
    rest = rest.groupBy("doc_id", "at", "around", "open").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    own = F.when(F.col("open"), F.struct("doc_id", "at"))
    rest = rest.groupBy(own.alias("own"), "around", "open").agg(F.min(F.struct("doc_id", "at", "start", "end")).alias("x"))
    return stored(rest.select("x.*", "open"), "open_windows")


def shared_passages(docs: DataFrame, n_words: int = WORDS) -> DataFrame:
    """Passages of ``n_words`` words or more that an earlier document has too.

    Returns ``doc_id``, ``start`` and ``end`` in code points, and ``source_id``,
    the smaller id of a document with the passage.  Case of A-Z and white space
    don't count.  Needs distinct ``doc_id``s; rows without one, and null or short
    texts, share nothing.
    """
    width = n_words - W.SHINGLE_WORDS + 1
    half = width // 2
    # Two distances on each side, so that a word added or missing in between does no harm.
    halfway = [(0, half - 1), (0, half), (1 - half, 0), (-half, 0)]
    ends = [(i, i + width - 1) for i in range(1 - width, 1)]
    rows, found = windows(docs, n_words).withColumn("open", F.lit(True)), None
    for finer in (halfway, ends, None):
        keys = rows.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last"), F.count("*").alias("n"))
        hits = stored(_joined(rows, stored(keys.where("source_id < last").drop("last"), "signatures")), "windows")
        sources = hits.where("doc_id = source_id").groupBy("key").agg(F.min("start").alias("s_start"), F.max("end").alias("s_end"), F.first("n").alias("n"))
        later = hits.where("open AND doc_id != source_id").drop("n")
        new = _compared(docs, stored(_hull(_joined(later, stored(sources, "sources"))), "places"), n_words)
        found = found.union(new) if found else new
        if finer:
            rows = stored(finer_windows(docs, _still_open(hits, found), finer, width), "finer")
    return found.distinct()


def _in_common(a: pd.Series, b: pd.Series) -> np.ndarray:
    """How many shingles of each text of ``a`` its counterpart in ``b`` has too."""

    def numbered(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for row, end, data, offsets in W.slices(pa.array(texts, pa.string())):
            one, first = W.shingles(W.split(data, offsets))
            rows.append(np.repeat(np.arange(row, end), np.diff(first)))
            hashes.append(W.mix(one + W.mix(rows[-1].astype(np.uint64))))
        return np.concatenate(rows), np.concatenate(hashes)

    rows, hashes = numbered(a)
    return np.bincount(rows[np.isin(hashes, numbered(b)[1])], minlength=len(a))


def _words(texts: pd.Series) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each text's word hashes, and where its words start and end in code points."""
    out = []
    for _, _, data, offsets in W.slices(pa.array(texts, pa.string())):
        words = W.split(data, offsets)
        letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            begin = letters[offsets[i]]
            out.append((words.hashes[a:b], letters[words.starts[a:b]] - begin, letters[words.ends[a:b]] - begin))
    return out


def without(text: Column | str, spans: Column | str) -> Column:
    """The text without the spans, an array of structs with ``start`` and ``end``; without spans it stays as it is."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, a, b in zip(texts, starts, ends, strict=True):
            if text is not None and a is not None and len(a):
                parts, at = [], 0
                for start, end in sorted(zip(a, b, strict=True)):
                    if start > at:
                        parts.append(text[at:start])
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    spans = F.col(spans) if isinstance(spans, str) else spans
    return cut(text, spans["start"], spans["end"])


def shared_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return shared_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
