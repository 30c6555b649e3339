"""Quality scores from a generalised additive model with pairwise interactions.

Each measure of a text falls into a bin, and every bin has a number in the
measure's lookup table; the most useful pairs of measures have tables of their
own.  The tables are learned by cyclic boosting: again and again, each measure
in turn gets a shallow tree fitted to what the model still gets wrong.  A score
is the sum of the numbers looked up, so it can be read and checked by hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import words as W
from jornada.llm.labelled import SAMPLE, labelled_sample, remainder
from jornada.sources.sinks import output_root

MEASURES = (
    "words", "word_length", "letters", "capitals", "digits", "marks", "rare_signs", "bars", "exclamations",
    "repeated_words", "different_words", "line_length",
)
BINS = 32
CUT = 0.7


def _kinds() -> dict[str, np.ndarray]:
    code = np.arange(256)
    letter = ((code | 0x20) >= 0x61) & ((code | 0x20) <= 0x7A) | (code >= 0x80)
    is_in = lambda signs: np.isin(code, list(signs.encode()))
    return {
        "letters": letter, "capitals": (code >= 0x41) & (code <= 0x5A), "digits": is_in("0123456789"), "marks": is_in(".,;:?'\"()-"),
        "rare_signs": is_in("#$%&*+/<=>@[\\]^_`{}~"), "bars": is_in("|"), "exclamations": is_in("!"),
    }


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``MEASURES`` for each text of a slice; an empty text has zeros."""
    words = W.split(data, offsets)
    n_words, n_bytes = np.diff(words.first), np.diff(offsets)
    doc = np.repeat(np.arange(len(n_words)), n_words)
    per_doc = lambda flags: np.bincount(doc[flags], minlength=len(n_words))
    sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
    kinds = _kinds()
    found = {name: sums(table[data]) / np.maximum(n_bytes, 1) for name, table in kinds.items()}
    again = np.zeros(len(doc), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((words.hashes, doc))
    new = np.ones(len(doc), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (doc[1:] != doc[:-1])
    most = np.maximum(n_words, 1)
    found |= {
        "words": np.log1p(n_words), "word_length": np.bincount(doc, words.ends - words.starts, len(n_words)) / most,
        "repeated_words": per_doc(again) / most, "different_words": per_doc(new) / np.sqrt(most),
        "line_length": np.log1p(n_words / (1 + sums(data == 0x0A))),
    }
    return np.stack([found[name] for name in MEASURES], 1)


@dataclass(frozen=True)
class Model:
    """``edges`` of each measure's bins, its ``tables``, and tables for ``pairs`` of measures."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    base: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, x[:, i], "right") for i, edges in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, for rows of measures."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total = total + table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins: the best step for each bin, with at most ``2 ** depth`` different ones."""
    total, mass = gradient.sum(), weight.sum()
    leaf = np.full(len(gradient), total / (mass + 1))
    if not depth or len(gradient) < 2:
        return leaf
    left, below = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (below + 1) + (total - left) ** 2 / (mass - below + 1) - total**2 / (mass + 1)
    at = int(np.argmax(gain)) + 1
    if gain[at - 1] <= 1e-9:
        return leaf
    return np.concatenate((_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best step for each of four quarters of a table of two measures, and what it gains."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = lambda c: np.stack([c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1], c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1]])
    steps = quarters(g) / (quarters(w) + 1)
    gain = (steps * quarters(g)).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    step = np.empty_like(gradient)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = steps[:, i, j]
    return step, float(gain[i, j])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.2) -> Model:
    """Learns the tables from measures and labels 0 or 1; without both labels, every score is the same."""
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(len(MEASURES))]
    tables = np.zeros((len(MEASURES), BINS))
    share = (y.sum() + 1) / (len(y) + 2)
    model = Model(edges, tables, [], np.zeros((0, BINS, BINS)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    bins, total = model.bins(x), np.full(len(y), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(len(MEASURES)):
            gradient, weight = (np.bincount(bins[:, i], v, BINS) for v in left())
            step = rate * _tree(gradient, weight, 2)
            tables[i] += step
            total += step[bins[:, i]]
    table = lambda i, j, v: np.bincount(bins[:, i] * BINS + bins[:, j], v, BINS * BINS).reshape(BINS, BINS)
    gains = {(i, j): _pair_tree(*(table(i, j, v) for v in left()))[1] for i in range(len(MEASURES)) for j in range(i)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    pair_tables = np.zeros((pairs, BINS, BINS))
    for _ in range(rounds // 3):
        for k, (i, j) in enumerate(chosen):
            step = rate * _pair_tree(*(table(i, j, v) for v in left()))[0]
            pair_tables[k] += step
            total += step[bins[:, i], bins[:, j]]
    # Scores are moved so that CUT parts the labels best.
    order = np.argsort(total)
    right = np.cumsum(y[order] == 0) / (y == 0).sum() - np.cumsum(y[order] == 1) / (y == 1).sum()
    at = int(np.argmax(right))
    middle = (total[order][at] + total[order][min(at + 1, len(y) - 1)]) / 2
    return Model(edges, tables, chosen, pair_tables, float(model.base - middle + np.log(CUT / (1 - CUT))))


def _measured(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(MEASURES))), *(measure(data, offsets) for _, _, data, offsets in W.slices(column))])


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Model:
    """A model from about ``rows`` labelled documents at most, one fold in four held out.

    Spark measures the texts; the driver gets a few numbers for each of those rows.
    """
    output_root(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(_measured(batch.column("text"))), pa.list_(pa.float64())), batch.column("label")], names=["x", "label"])

    sample = labelled_sample(docs, labels, "quality", 4, 2, rows).mapInArrow(measured, "x array<double>, label int").toPandas()
    return fit(np.array(sample.x.tolist(), float).reshape(-1, len(MEASURES)), (sample.label > 0).to_numpy(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and the ``score`` of each row's text, 0 to 1; null texts count as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_measured(batch.column("text"))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality, and whether its fold was held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    scored = score(docs, learn_from(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
