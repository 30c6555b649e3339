"""Packing of tokenised documents into fixed-length training sequences.

The documents' ids form one long stream that is cut every ``length`` ids.
Each task cuts its own part of the stream and writes the pieces down.  Prefix
sums over the tasks' totals then number the full sequences; what is left at the
end of each task, less than one sequence, is joined and cut in the same way.
So every text is tokenised once, and only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.bpe import known_words, read_vocabulary
from jornada.sources.sinks import output_root

LENGTH = 2048
END_ID = 1


def _cut(doc: int | None, ids: bytes, at: int, length: int) -> Iterator[tuple[int | None, int, int, bytes, int, int]]:
    """Pieces of a document whose first id lies at ``at`` in the stream: start, length, ids, sequence, offset."""
    n, start = len(ids) // 4, 0
    while start < n:
        sequence, offset = divmod(at + start, length)
        size = min(length - offset, n - start)
        yield doc, start, size, ids[4 * start : 4 * (start + size)], sequence, offset
        start += size


def _id_lists(pieces: Sequence[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in pieces)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(pieces), "<i4")))


def pack(docs: DataFrame, vocabulary_path: str | None = None, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of the sequences that hold all documents; needs ``doc_id`` and ``text``.

    Each document is its ids and then ``end_id``; a null or empty text has
    ``end_id`` alone, and repeated rows are documents of their own.  A piece
    has ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place there) and ``ids``.
    Sequences have no gaps, and all but the last are full: a sequence is the
    ``ids`` of its pieces by ``offset``.
    """
    output_root(docs.sparkSession)
    vocabulary = read_vocabulary(vocabulary_path)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, sequence long, offset long, full boolean, ids array<int>"

    def cut_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, at, held = known_words(vocabulary), TaskContext.get().partitionId(), 0, []

        def rows(pieces: list[tuple], full: bool) -> pa.RecordBatch:
            doc, start, size, ids, total, sequence, offset = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                    pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(total, pa.int64()),
                    pa.array([part] * len(doc), pa.int32()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                    pa.array([full] * len(doc)), _id_lists(ids),
                ],
                names=[x.split()[0] for x in schema.split(", ")],
            )

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for row, end, data, offsets in W.slices(batch.column("text")):
                words = W.split(data, offsets, W.EXACT)
                which = known.find(data, words.starts, words.ends, words.hashes)
                ids, begins = W.gather(known.values, known.first, which)
                ends = begins[words.first] * 4
                ids = ids.tobytes()
                for i, doc in enumerate(names[row:end]):
                    own = ids[ends[i] : ends[i + 1]] + end_id.to_bytes(4, "little")
                    held += ((*x[:4], len(own) // 4, *x[4:]) for x in _cut(doc, own, at, length))
                    at += len(own) // 4
                full = [x for x in held if x[5] < at // length]
                if full:
                    yield rows(full, True)
                held = held[len(full) :]
        if held:
            yield rows(held, False)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut_part, schema).checkpoint()

    # One row for each task, with the full sequences and the ids left over that lie before its part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part").agg(
        F.coalesce(F.max(F.when(F.col("full"), F.col("sequence") + 1)), F.lit(0)).alias("n_full"),
        F.coalesce(F.sum(F.when(~F.col("full"), F.col("length"))), F.lit(0)).alias("n_left"),
    )
    parts = parts.select(
        "part",
        F.coalesce(F.sum("n_full").over(before), F.lit(0)).alias("full_before"),
        F.coalesce(F.sum("n_left").over(before), F.lit(0)).alias("left_before"),
        F.sum("n_full").over(Window.partitionBy()).alias("all_full"),
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, lists = [], []
            for x in batch.to_pylist():
                for _, start, size, ids, sequence, offset in _cut(None, np.array(x["ids"], "<i4").tobytes(), x["at"], length):
                    out.append((x["doc_id"], x["start"] + start, size, zlib.crc32(ids), x["doc_tokens"], x["all_full"] + sequence, offset))
                    lists.append(ids)
            numbers = [pa.array(x, pa.int64()) for x in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 7
            yield pa.RecordBatch.from_arrays([*numbers, _id_lists(lists)], names=[*columns, "sequence_id", "offset", "ids"])

    placed = pieces.join(F.broadcast(parts), "part")
    whole = placed.where("full").select(*columns, (F.col("full_before") + F.col("sequence")).alias("sequence_id"), "offset", "ids")
    left = placed.where("NOT full").select(*columns, "ids", "all_full", (F.col("left_before") + F.col("offset")).alias("at"))
    return whole.unionByName(left.mapInArrow(cut_left, ", ".join(f"{x} long" for x in [*columns, "sequence_id", "offset"]) + ", ids array<int>"))


def packed_documents(spark, source_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"))
