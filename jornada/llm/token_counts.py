"""Token counts of documents without storing their tokens.

Each different pre-token (a word with the space before it, or the marks after
it) is scored once.  Pre-tokens are the leaves of a trie: the best scores and
the counts of a prefix are computed once for all that share it, and a leaf
keeps its count.  A document's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.unigram import SPACE, read_model, segments, unigram


def count_words(model: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number of tokens; the trie is walked depth first, in sorted order."""
    scorer = unigram(model)
    texts = [x.decode("utf-8", "replace").replace(" ", SPACE) for x in words]
    counts = np.zeros(len(texts), np.int64)
    last, best, back, tokens = "", [0.0], [0], [0]
    for i in sorted(range(len(texts)), key=texts.__getitem__):
        text = texts[i]
        shared, most = 0, min(len(last), len(text))
        while shared < most and last[shared] == text[shared]:
            shared += 1
        del best[shared + 1 :], back[shared + 1 :], tokens[shared + 1 :]
        scorer.forward(text, shared, best, back)
        for end in range(shared + 1, len(text) + 1):
            tokens.append(tokens[end - back[end]] + 1 if back[end] else tokens[end - 1] + len(text[end - 1].encode()))
        counts[i], last = tokens[-1], text
    return counts, np.arange(len(texts) + 1)


@functools.lru_cache(maxsize=1)
def known_counts(model: bytes) -> W.Memo:
    """Counts of words, kept from task to task of a Python worker."""
    return W.Memo(functools.partial(count_words, model))


def with_leading_space(column: pa.Array) -> pa.Array:
    """Texts with the space in front that the vocabulary expects; null and empty stay empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    return pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string())))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row's ``text``.

    Words are split at white space.  Null and empty texts have 0 of both;
    repeated rows stay rows of their own, and other columns play no part.
    """
    model = read_model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_counts(model)
        for batch in batches:
            names = batch.column("doc_id")
            for row, end, data, offsets in W.slices(with_leading_space(batch.column("text"))):
                starts, first = segments(data, offsets)
                ends = np.append(starts[1:], len(data))
                which = known.find(data, starts, ends, W.hash_runs(data, starts, W.EXACT))
                total = np.concatenate(([0], np.cumsum(known.values[which])))[first]
                n_words = np.diff(W.split(data, offsets).first)
                yield pa.RecordBatch.from_arrays([names.slice(row, end - row), pa.array(n_words), pa.array(np.diff(total))], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"))
