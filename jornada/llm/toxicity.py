"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, digits and
signs that stand for letters, and case.  The lexicon holds beginnings of words,
so it also catches endings never seen before.  An Aho-Corasick automaton finds
all entries in one pass; where entries overlap, the longest counts.  So an
exception phrase that begins with an entry and weighs nothing cancels it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm.labelled import SAMPLE, labelled_sample, remainder
from jornada.sources.sinks import output_root

#: Phrases in which a word often used as an insult is none.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "scum line", "stupid simple")

#: Cyrillic and Greek letters that look Latin.
_LOOKALIKES = str.maketrans("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeiknoptux")
_OTHER_SCRIPTS = re.compile(r"[Ͱ-ԯ！-～]")
_FULL_WIDTH = {0xFEE0 + i: i for i in range(0x21, 0x7F)}
#: Digits and signs that stand for letters.
_STANDS_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Bytes of UTF-8: ASCII to lower-case letters or space; accented Latin capitals to small ones.
_FOLD = bytes(
    ord(_STANDS_FOR.get(chr(i), chr(i).lower() if chr(i).isalpha() else " ")) if i < 0x80 else i + 0x20 if i < 0x9F else i for i in range(256)
)
_SHORTEST, _LONGEST = 3, 14
#: An entry must be this much likelier in toxic texts, by the log-likelihood ratio test.
_EVIDENCE = 20.0
_LEAST_WEIGHT = 4.0


def fold(text: str | None) -> str:
    """Folded text with a space in front of each word; each byte of UTF-8 is one character."""
    text = text or ""
    if _OTHER_SCRIPTS.search(text):
        text = text.translate(_FULL_WIDTH).lower().translate(_LOOKALIKES)
    return " " + text.encode("utf-8", "replace").translate(_FOLD).decode("latin-1")


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded word beginnings, and the density that scores 0.5."""

    weights: dict[str, float]
    middle: float = 1.0
    exceptions: Sequence[str] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in (self.weights | dict.fromkeys(map(fold, self.exceptions), 0.0)).items():
            found.add_word(term, weight)
        if not len(found):
            return None
        found.make_automaton()
        return found


def density(automaton: ahocorasick.Automaton | None, text: str | None) -> float:
    """Weight of all matches over the square root of the length in words."""
    if not text or automaton is None:
        return 0.0
    folded = fold(text)
    weight = math.fsum(w for _, w in automaton.iter_long(folded))
    return weight / math.sqrt(1 + folded.count(" ")) if weight else 0.0


def _beginnings(text: str | None) -> set[str]:
    return {" " + word[:k] for word in set(fold(text).split()) for k in range(_SHORTEST, min(len(word), _LONGEST) + 1)}


def _counts(sample: DataFrame, among: set[str] | None) -> DataFrame:
    """In how many toxic and clean texts each word beginning occurs; each batch is added up first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            seen = {1: Counter(), 0: Counter()}
            for text, label in zip(x.text, x.label, strict=True):
                found = _beginnings(text)
                seen[int(label > 0)].update(found if among is None else found & among)
            terms = list(seen[0] | seen[1])
            yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    return sample.mapInPandas(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _evidence(toxic: float, clean: float, all_toxic: int, all_clean: int) -> float:
    share = (toxic + clean) / (all_toxic + all_clean)
    part = lambda k, n: k * math.log(k / (n * share)) if k else 0.0
    rest = lambda k, n: (n - k) * math.log((n - k) / (n * (1 - share))) if n > k else 0.0
    return 2 * (part(toxic, all_toxic) + part(clean, all_clean) + rest(toxic, all_toxic) + rest(clean, all_clean))


def learn(sample: DataFrame) -> Lexicon:
    """A lexicon from ``text`` and ``label`` (1: toxic) of a bounded sample.

    Counting runs on Spark; the driver gets word beginnings found in at least
    one in a hundred toxic texts, and one number for each row of the sample.
    """
    totals = {bool(r["label"]): r["n"] for r in sample.groupBy((F.col("label") > 0).alias("label")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return Lexicon({})
    often = _counts(sample.where("label > 0"), None).where(F.col("toxic") >= max(3, 0.01 * toxic))
    often = {r["term"] for r in often.select("term").collect()}
    weights, seen = {}, {}
    for r in _counts(sample, often).collect():
        weight = math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["clean"] + 0.5) / (clean + 1))
        if weight >= _LEAST_WEIGHT and _evidence(r["toxic"], r["clean"], toxic, clean) >= _EVIDENCE:
            weights[r["term"]], seen[r["term"]] = weight, r["toxic"]
    # A beginning that nearly always goes on in the same way says no more than the longer one,
    same = {term[:-1] for term in weights if seen[term] >= 0.95 * seen.get(term[:-1], math.inf)}
    # and one with several endings covers them all.
    kept: dict[str, float] = {}
    for term in sorted(weights.keys() - same, key=len):
        if not any(kept.get(term[:k], 0) >= weights[term] for k in range(_SHORTEST, len(term))):
            kept[term] = weights[term]
    lexicon = Lexicon(kept)

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return pd.Series([density(automaton, x) for x in texts], dtype=float)

    rows = sorted((r["x"], r["label"] > 0) for r in sample.select(measure("text").alias("x"), "label").collect())
    best, middle, toxic_below, clean_below = -1.0, 1.0, 0, 0
    for (x, label), (after, _) in zip(rows, [*rows[1:], (2 * rows[-1][0] + 1, True)], strict=True):
        toxic_below += label
        clean_below += not label
        right = clean_below / clean + (toxic - toxic_below) / toxic
        if after > x and right > best:
            best, middle = right, (x + after) / 2 if x else after / 2
    return Lexicon(lexicon.weights, middle)


def score(lexicon: Lexicon, text: Column | str) -> Column:
    """Toxicity of a text, 0 to 1; null and empty texts have 0, and the lexicon's middle 0.5."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        found = pd.Series([density(automaton, x) for x in texts], dtype=float)
        return found / (found + lexicon.middle)

    return scored(text)


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Lexicon:
    """A lexicon from about ``rows`` labelled documents at most; one fold in five is held out."""
    output_root(docs.sparkSession)
    return learn(labelled_sample(docs, labels, "toxic", 5, 0, rows))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, and whether its fold was held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    lexicon = learn_from(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), score(lexicon, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
