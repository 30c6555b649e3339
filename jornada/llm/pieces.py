"""SentencePiece encoding and decoding that splits giant documents.

Most texts are encoded whole.  A giant one is cut into chunks that any task can
take.  A piece may reach over a cut by some characters; that number is the
state there.  Each chunk gives a matrix: the best score for each state at its
start and each at its end.  A parallel scan combines the matrices by max-plus
products, which are associative, and fixes the state at each cut.  Then every
chunk finds its own pieces, and together they are those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.token_counts import with_leading_space
from jornada.llm.unigram import SPACE, Unigram, known_words, read_model, segments, unigram
from jornada.sources.sinks import output_root

CHUNK = 1 << 15
_BREAK = re.compile(rf"(?<=[^{SPACE}]){SPACE}|(?<=\n)|(?=\n)")


def _leave(model: Unigram, text: str, size: int) -> np.ndarray:
    """Best scores of ``text[:size]``, its last piece reaching 0, 1, 2 ... characters beyond."""
    best, out = [0.0], np.full(model.longest, -np.inf)
    model.forward(text[:size], 0, best, [0])
    out[0] = best[size]
    for j in range(1, min(model.longest, len(text) - size + 1)):
        for start in range(max(0, size + j - model.longest), size):
            if found := model.pieces.get(text[start : size + j]):
                out[j] = max(out[j], best[start] + found[0])
    return out


def transfer(model: Unigram, text: str, size: int) -> np.ndarray:
    """``m[i, j]``: best score of a chunk entered after ``i`` characters and left ``j`` beyond its ``size``.

    ``text`` goes on beyond the chunk by as much as a piece can reach.  All ways
    are alike between the first and the last word bound, so that part is left out.
    """
    m = np.full((model.longest, model.longest), -np.inf)
    bounds = [x.start() for x in _BREAK.finditer(text, 0, size)]
    end = _leave(model, text[bounds[-1] :], size - bounds[-1]) if bounds else None
    for i in range(min(model.longest, (bounds[0] if bounds else size) + 1)):
        if bounds:
            m[i] = _leave(model, text[i : bounds[0]], bounds[0] - i)[0] + end
        else:
            m[i] = _leave(model, text[i:], size - i)
    return m


def prefix_products(m: np.ndarray) -> np.ndarray:
    """Max-plus products of the first 1, 2, 3 ... matrices, in log2(n) parallel steps."""
    m, step = m.copy(), 1
    while step < len(m):
        m[step:] = np.stack([(a[:, :, None] + b[None]).max(1) for a, b in zip(m[:-step], m[step:], strict=True)])
        step *= 2
    return m


def states(m: np.ndarray) -> list[int]:
    """The state at the start of each chunk and at the end of the last, on the best way through all."""
    forward, at = prefix_products(m)[:, 0], [0]
    for k in range(len(m) - 1, 0, -1):
        at.append(int(np.argmax(forward[k - 1] + m[k][:, at[-1]])))
    return [0, *at[::-1]]


def writer(model: Unigram) -> Callable[[np.ndarray], bytes]:
    """Turns ids into the UTF-8 bytes of the text they stand for."""
    pieces = [piece.replace(SPACE, " ").encode() for piece in model.text]
    for value, i in model.bytes.items():
        pieces[i] = bytes([value])
    letters, first = np.frombuffer(b"".join(pieces), np.uint8), np.concatenate(([0], np.cumsum(list(map(len, pieces)))))
    return lambda ids: W.gather(letters, first, ids)[0].tobytes()[1:]


def _encode_whole(rows: DataFrame, model: bytes, decoded: bool) -> DataFrame:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, write = known_words(model), writer(unigram(model))
        for batch in batches:
            for row, end, data, offsets in W.slices(with_leading_space(batch.column("text"))):
                starts, first = segments(data, offsets)
                which = known.find(data, starts, np.append(starts[1:], len(data)), W.hash_runs(data, starts, W.EXACT))
                ids, begins = W.gather(known.values, known.first, which)
                each = [ids[a:b] for a, b in zip(begins[first], begins[first][1:])]
                columns = {"doc_id": batch.column("doc_id").slice(row, end - row), "ids": pa.array([x.tobytes() for x in each], pa.binary())}
                if decoded:
                    columns["text"] = pa.array([write(x).decode("utf-8", "replace") for x in each], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(whole, "doc_id long, ids binary" + ", text string" * decoded)


def _encode_in_chunks(rows: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """Each giant text goes by a key of its own, so ids stay exact and repeated rows are encoded once."""
    reach = unigram(model).longest
    key = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), "text"), 256)
    giant = rows.withColumn("row", key).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.count("*").alias("copies"))
    giant = giant.checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                text = SPACE + text.as_py().replace(" ", SPACE)
                bounds = [*range(0, len(text) - chunk + 1, chunk), len(text)]
                for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    yield pa.RecordBatch.from_pydict({"row": [row], "part": pa.array([part], pa.int32()), "size": pa.array([end - start], pa.int32()), "text": [text[start : end + reach - 1]]})

    chunks = giant.select("row", "text").mapInArrow(cut, "row string, part int, size int, text string").checkpoint()

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            x["m"] = [transfer(unigram(model), t, n).ravel() for t, n in zip(x.text, x["size"], strict=True)]
            yield x[["row", "part", "m"]]

    def through(x: pd.DataFrame) -> pd.DataFrame:
        x = x.sort_values("part")
        at = states(np.stack([m.reshape(reach, reach) for m in x.m]))
        return x[["row", "part"]].assign(enters=at[:-1], leaves=at[1:])

    def backtrace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = unigram(model)
        for x in batches:
            out = []
            for text, enters, end in zip(x.text, x.enters, x["size"] + x.leaves, strict=True):
                best, back = [0.0], [0]
                text = text[enters:end]
                scorer.forward(text, 0, best, back)
                out.append(np.array(scorer.path(text, back), "<u4").tobytes())
            yield x[["row", "part"]].assign(ids=out)

    found = chunks.mapInPandas(matrices, "row string, part int, m array<double>").groupBy("row").applyInPandas(through, "row string, part int, enters int, leaves int")
    parts = chunks.join(found, ["row", "part"]).mapInPandas(backtrace, "row string, part int, ids binary")
    in_order = F.array_sort(F.collect_list(F.struct("part", F.hex("ids").alias("ids"))))
    joined = parts.groupBy("row").agg(F.unhex(F.array_join(in_order["ids"], "")).alias("ids"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return giant.select("row", "doc_id", "copies").join(joined, "row").select("doc_id", "ids", copies).drop("copy")


def encode(docs: DataFrame, model_path: str | None = None, chunk: int = CHUNK, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of each row's ``text``, as little-endian unsigned 32-bit numbers.

    Texts of two chunks or more are split.  Null and empty texts have no ids;
    repeated rows and rows without ``doc_id`` stay rows of their own, and other
    columns play no part.  Where two segmentations are equally good, a split text may
    take the other one.  With ``decoded`` there is also the ``text`` that the ids stand for.
    """
    output_root(docs.sparkSession)
    model = read_model(model_path)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    giant = F.coalesce(F.length("text") >= 2 * chunk, F.lit(False))
    large = _encode_in_chunks(rows.where(giant), model, chunk)
    return _encode_whole(rows.where(~giant), model, decoded).unionByName(decode(large, model_path) if decoded else large)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for; no ids give an empty text."""
    model = read_model(model_path)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = writer(unigram(model))
        for batch in batches:
            out = [write(np.frombuffer(ids or b"", "<u4")).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("text", pa.array(out, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, ids binary, text string")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of pieces, checksum of ids, and digest of the text decoded from them."""
    decoded = encode(spark.read.parquet(f"{source_dir}/documents.parquet"), decoded=True)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256")
    )
