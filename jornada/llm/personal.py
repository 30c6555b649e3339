"""Personal data in documents: patterns, and a skip-chain random field for the rest.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
that are written out in full and pass their checks.  Other mentions look like
such data but fail a pattern, say a phone number without its country code.
Those of one document form a conditional random field with all its mentions:
neighbours are linked, and so are distant ones with the same user name or last
digits.  Loopy message passing then labels like mentions alike, so a mention
counts as personal data if a confirmed one elsewhere in the text backs it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, str]

_ANY = re.compile(r"[0-9@]")
_USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Anything that could be personal data: numbers with separators, and names around an @.
_MENTION = re.compile(r"(?<![^\s<(\"':,;])[^\s@<>()\"':,;]{1,64}@[^\s@<>()\"':,;]+|\+?\(?[0-9](?:[ ().-]{0,2}[0-9])+")

#: Log-potentials: of a mention that fails its pattern being nothing, and of like mentions having the same label.
_FAILED, _ALIKE = 4.0, 7.0
_SURE = 0.9
_LABELS = ("", *KINDS)


def _luhn(digits: str) -> bool:
    double = "0246813579"
    return sum(int(double[int(x)]) if i % 2 else int(x) for i, x in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _USER:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def confirmed(text: str | None) -> list[Span]:
    """Spans (start, end, kind) that match a pattern and pass its checks, by start and kind."""
    if not text or not _ANY.search(text):
        return []
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(x) < 4 and int(x or 0) < 256 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def form(part: str) -> str:
    """How a mention looks: an @, or else a leading +, the separators it has and its number of digits, 20 at most."""
    if "@" in part:
        return "@"
    return "+" * part.startswith("+") + "".join(x for x in " (.-" if x in part) + str(min(sum(map(str.isdigit, part)), 20))


@dataclass(frozen=True)
class Mention:
    start: int
    end: int
    form: str
    key: str
    label: str


def mentions(text: str, known: list[Span]) -> list[Mention]:
    """Confirmed spans, and all else that could be personal data, in order."""
    out = [(start, end, kind) for start, end, kind in known]
    taken, i = sorted(known), 0
    for m in _MENTION.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        free = i == len(taken) or taken[i][0] >= m.end()
        if free and ("@" in m[0] or sum(map(str.isdigit, m[0])) >= 7):
            out.append((*m.span(), ""))
    found = []
    for start, end, kind in sorted(out):
        part = text[start:end]
        digits = "".join(filter(str.isdigit, part))
        key = part.partition("@")[0].lower() if "@" in part else digits[-7:]
        found.append(Mention(start, end, form(part), key, kind))
    return found


@dataclass(frozen=True)
class Field:
    """Log-potentials of a label given a mention's form, and of neighbouring labels."""

    forms: dict[str, np.ndarray]
    neighbours: np.ndarray

    def label(self, found: list[Mention], rounds: int = 10) -> list[str]:
        """Each mention's label; confirmed ones keep theirs."""
        if all(m.label for m in found) or not any(m.label for m in found):
            return [m.label for m in found]
        own = np.zeros((len(found), len(_LABELS)))
        for i, m in enumerate(found):
            if m.label:
                own[i] = np.where(np.array(_LABELS) == m.label, 0.0, -50.0)
            else:
                own[i] = self.forms.get(m.form, 0.0)
                own[i, 0] += _FAILED
        a, b, potentials, last = [], [], [], {}
        for i, m in enumerate(found):
            if i:
                a.append(i - 1), b.append(i), potentials.append(self.neighbours)
            if m.key in last:
                a.append(last[m.key]), b.append(i), potentials.append(_ALIKE * np.eye(len(_LABELS)))
            last[m.key] = i
        # Each link carries a message either way.
        source, target = np.array(a + b), np.array(b + a)
        potential = np.array(potentials + [p.T for p in potentials])
        back = np.roll(np.arange(len(source)), len(a))
        messages = np.zeros((len(source), len(_LABELS)))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, target, messages)
            new = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + potential, axis=1)
            new -= new.max(1, keepdims=True)
            done = np.abs(new - messages).max() < 1e-3
            messages = 0.5 * messages + 0.5 * new
            if done:
                break
        total = own.copy()
        np.add.at(total, target, messages)
        sure = np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))
        return [m.label or (_LABELS[k] if sure[i, k] >= _SURE else "") for i, (m, k) in enumerate(zip(found, sure.argmax(1), strict=True))]


def learn(docs: DataFrame) -> Field:
    """Counts which kinds confirmed mentions of a form are, and which follow each other, over all documents.

    Whether an unconfirmed mention is personal data is unknown, so it counts
    neither way, however many look like it.  The counts tell kinds apart, and a
    like mention in the same text tells whether it is one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            seen: Counter = Counter()
            for text in x.text:
                known = confirmed(text)
                found = mentions(text, known) if known else []
                seen.update(("form", m.form, m.label) for m in found if m.label)
                seen.update(("next", a.label, b.label) for a, b in zip(found, found[1:]) if a.label and b.label)
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["what", "x", "label", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInPandas(count, "what string, x string, label string, n long").groupBy("what", "x", "label").agg(F.sum("n").alias("n"))
    forms: dict[str, np.ndarray] = {}
    neighbours = np.ones((len(KINDS), len(KINDS)))
    for r in counts.collect():  # a few thousand at most, as there are so many forms
        if r["what"] == "form":
            forms.setdefault(r["x"], np.ones(len(KINDS)))[KINDS.index(r["label"])] += r["n"]
        else:
            neighbours[KINDS.index(r["x"]), KINDS.index(r["label"])] += r["n"]
    expected = neighbours.sum(1, keepdims=True) * neighbours.sum(0) / neighbours.sum()
    # "Nothing" is as likely as the likeliest kind, and beside any neighbour as by chance.
    likely = np.clip(np.log(neighbours / expected), 0, 1)
    return Field({form: np.append(0.0, np.log(n / n.max())) for form, n in forms.items()}, np.pad(likely, ((1, 0), (1, 0))))


def personal_data(text: str | None, field: Field) -> tuple[list[Span], list[Span]]:
    """The confirmed spans of a text, and all spans."""
    known = confirmed(text)
    if not known:
        return [], []
    found = mentions(text, known)
    spans = {(m.start, m.end, label) for m, label in zip(found, field.label(found), strict=True) if label}
    return known, sorted(spans | set(known), key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def write(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(field: Field, text: Column | str) -> Column:
    """The text with each span of personal data replaced by its kind in brackets; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, end = [], 0
            for start, stop, kind in personal_data(text, field)[1]:
                if start >= end:
                    parts += text[end:start], f"[{kind.upper()}]"
                end = max(end, stop)
            out.append("".join(parts) + text[end:] if parts else text)
        return pd.Series(out, dtype=object)

    return redacted(text)


def find(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans`` of each row.

    The counts and the digest are of the confirmed spans, ``spans`` has all, as
    kind:start:end in code points.  Null and empty texts have none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [personal_data(text.as_py(), field) for text in batch.column("text")]
            out = {"doc_id": batch.column("doc_id")}
            out |= {f"n_{kind}": [sum(s[2] == kind for s in known) for known, _ in found] for kind in KINDS}
            out |= {"base_sha256": [hashlib.sha256(write(known).encode()).hexdigest() for known, _ in found], "spans": [write(spans) for _, spans in found]}
            yield pa.RecordBatch.from_pydict(out)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, f"doc_id long, {counts}, base_sha256 string, spans string")


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return find(docs, learn(docs))
