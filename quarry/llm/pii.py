"""Personal data in texts: fixed patterns plus a classifier for what they miss.

Strict patterns find emails, IP addresses, card and phone numbers; those
spans are always reported. Looser patterns propose more spans. Labelers -
the shape itself, lists of known endings and prefixes, and the words around -
vote for or against each proposal or abstain. Expectation-maximisation over
the counts of vote patterns estimates how reliable every labeler is, and a
logistic classifier trained on the resulting probabilities decides which
proposals are reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import logistic
from quarry.session import materialize, read_table

KINDS = ("email", "ip", "card", "phone")
ACCEPT = 0.9

# Patterns start only where a run of digits does, so a long run is read once.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*", re.A)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.A)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Looser shapes: spelled-out addresses and national phone numbers.
_SPELLED_EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]{1,64}(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}"
                            r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]{2,63}){1,4}\b", re.A | re.I)
_NATIONAL_PHONE = re.compile(r"(?<![0-9+.(-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])")

#: Common top-level domains, and first digits that card issuers and trunk calls use.
DOMAIN_ENDINGS = frozenset("com org net edu gov io info biz de fr es it nl uk eu ch at be pl se us ca au jp cn in br".split())
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
#: Words near a span that speak for its kind, or for something else.
SUPPORT = {"email": ("mail", "contact", "write"), "ip": ("ip", "server", "host"),
           "card": ("card", "visa", "payment", "credit"), "phone": ("phone", "tel", "call", "mobile", "fax")}
AGAINST = ("order", "isbn", "version", "invoice", "ticket", "serial", "id", "no.")
CONTEXT_CHARS = 40
LABELERS = 3


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the strict patterns' matches, in order."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() > 11 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _votes(text: str, start: int, kind: int, end: int, strict: bool) -> int:
    """The labelers' votes on a span as one number: base 3, 0 against, 1 abstains, 2 for."""
    span = text[start:end]
    digits = "".join(c for c in span if c.isdigit())
    if kind == 0:
        known = 2 if re.split(r"[^a-z]+", span.lower())[-1] in DOMAIN_ENDINGS else 0
    elif kind == 2:
        known = 2 if digits.startswith(CARD_PREFIXES) else 0
    elif kind == 3:
        known = 2 if span[0] in "+(" or digits[0] == "0" else 1
    else:
        known = 1
    around = (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]).lower()
    near = set(re.findall(r"[a-z]+\.?", around))
    context = 2 if near & {*SUPPORT[KINDS[kind]]} else 0 if near & {*AGAINST} else 1
    return (2 if strict else 0) + 3 * known + 9 * context


def proposed_spans(text: str) -> list[tuple[int, int, int, bool, int]]:
    """``(start, kind, end, fixed, votes)``: all strict spans, and looser ones that overlap none before them."""
    fixed = fixed_spans(text)
    out = [(s, k, e, True, _votes(text, s, k, e, True)) for s, k, e in fixed]
    loose = [(m.start(), 0, m.end()) for m in _SPELLED_EMAIL.finditer(text)] if re.search(r"\bat\b", text, re.I) else []
    loose += [(m.start(), 3, m.end()) for m in _NATIONAL_PHONE.finditer(text)]
    starts, reach, done = [s for s, *_ in fixed], list(accumulate((e for *_, e in fixed), max)), 0
    for s, k, e in sorted(loose):
        begun = bisect_left(starts, e)  # strict spans that start before this one ends
        if s >= done and not (begun and reach[begun - 1] > s):
            out.append((s, k, e, False, _votes(text, s, k, e, False)))
            done = e
    return sorted(out)


def label_probabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler (0 against, 1
    abstains, 2 for); labelers err independently given the truth. Starts from
    the majority, which also settles which class is which.
    """
    p = np.clip(0.5 + (votes - 1).mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(steps):
        log_odds = np.log((p @ counts + 1) / ((1 - p) @ counts + 1)) + np.zeros(len(p))
        for column in votes.T:
            said = np.array([[((p if yes else 1 - p) * counts)[column == v].sum() + 0.5 for v in range(3)] for yes in (0, 1)])
            said /= said.sum(axis=1, keepdims=True)
            log_odds += np.log(said[1, column] / said[0, column])
        new = 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return p


@dataclass(frozen=True)
class SpanModel:
    """Votes, per kind, for which a proposed span counts as personal data."""

    accepted: frozenset[tuple[int, int]]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        return [(s, k, e) for s, k, e, fixed, votes in proposed_spans(text or "") if fixed or (k, votes) in self.accepted]


def fit_model(patterns: DataFrame, accept: float = ACCEPT) -> SpanModel:
    """Fit on ``patterns(kind, votes, n)``, the number of proposed spans for every kind and vote pattern.

    There are at most ``len(KINDS) * 3 ** LABELERS`` patterns, whatever the corpus.
    """
    rows = patterns.collect()
    if not rows:
        return SpanModel(frozenset())
    votes = np.array([[r.votes // 3 ** i % 3 for i in range(LABELERS)] for r in rows])
    counts = np.array([r.n for r in rows], float)
    kinds = np.array([r.kind for r in rows])
    truth = np.zeros(len(rows))
    for kind in np.unique(kinds):
        truth[kinds == kind] = label_probabilities(votes[kinds == kind], counts[kinds == kind])
    features = np.column_stack([votes == 0, votes == 2, *(kinds == k for k in range(len(KINDS)))]).astype(float)
    p = logistic.predict(logistic.fit(features, truth, counts), features)
    return SpanModel(frozenset((r.kind, r.votes) for r, x in zip(rows, p, strict=True) if x >= accept))


SPANS = "array<struct<start:int,kind:int,end:int,fixed:boolean,votes:int>>"


def _proposals(text: F.Column) -> F.Column:
    @F.arrow_udf(SPANS)
    def compute(texts: pa.Array) -> pa.Array:
        names = ("start", "kind", "end", "fixed", "votes")
        kind = pa.struct([(n, pa.bool_() if n == "fixed" else pa.int32()) for n in names])
        return pa.array([[dict(zip(names, s, strict=True)) for s in proposed_spans(t.as_py() or "")] for t in texts], pa.list_(kind))
    return compute.asNondeterministic()(text)  # else a filter for empty lists would search each text once more


def _patterns(proposed: DataFrame) -> DataFrame:
    return proposed.select(F.inline("spans")).groupBy("kind", "votes").agg(F.count("*").alias("n"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (its place in ``KINDS``) and ``fixed`` (found by a strict pattern). Null
    texts have none.
    """
    proposed = materialize(docs.select("doc_id", _proposals(F.col("text")).alias("spans")))
    accepted = [100 * k + v for k, v in sorted(fit_model(_patterns(proposed)).accepted)]
    known = F.array(*map(F.lit, accepted)).cast("array<int>")
    return proposed.select("doc_id", F.filter("spans", lambda s: s.fixed | F.array_contains(known, 100 * s.kind + s.votes)).alias("spans"))


def _listed(spans: F.Column) -> F.Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the strict patterns' spans, and all spans."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    fixed = F.filter("spans", lambda s: s.fixed)
    kinds = F.transform(fixed, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    ``n_chars``, where there is such a column, is set to the new length; rows,
    null texts and other columns stay as they are. The texts are searched
    twice, once to fit the classifier and once to replace.
    """
    model = fit_model(_patterns(docs.select(_proposals(F.col("text")).alias("spans"))))

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        out = []
        for text in (t.as_py() for t in texts):
            pieces, done = [], 0
            for start, kind, end in model.spans(text):
                if end > done:
                    pieces += [text[done:max(start, done)], f"<{KINDS[kind].upper()}>" if start >= done else ""]
                    done = end
            out.append("".join([*pieces, text[done:]]) if done else text)
        return pa.array(out, pa.string())

    out = docs.withColumn("text", replaced("text"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))
    return out.select(docs.columns)
