"""Prepares a text corpus for training, from raw documents to packed sequences.

Each stage takes the session, the documents its predecessor kept and the folder
of the source tables.  All but the last return documents with the same columns,
whatever these are called; ``n_chars`` follows the text where there is one.
Repeated rows are handled alike, null and empty texts pass through all stages,
and no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import neardups, packing, passages, personal, toxicity
from jornada.llm.tables import bound_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents with a toxicity under 0.5; the lexicon comes from the labelled source documents."""
    bound_batches(spark)
    lexicon = toxicity.learn_from(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(toxicity.score(lexicon, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest ``doc_id``.

    Documents without words or without ``doc_id`` stay.
    """
    groups = neardups.near_duplicates(docs)
    dropped = groups.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    one = stored(dropped, "dropped")
    return docs.join(one, "doc_id", "left_anti").select(docs.columns)


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents with another text, and its length where they have one."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has too."""
    own = next(name for n in range(len(docs.columns) + 1) if (name := f"shared_spans_{n}") not in docs.columns)
    spans = passages.shared_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(own))
    return _with_text(docs.join(stored(spans, "spans"), "doc_id", "left"), passages.without("text", own), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    bound_batches(spark)
    return _with_text(docs, personal.redact(personal.learn(docs), "text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    bound_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder, each written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
