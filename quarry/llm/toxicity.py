"""Toxicity scores from a weighted lexicon.

Texts are folded (compatibility forms, look-alike letters, digits written
for letters) and searched for all lexicon entries at once with an
Aho-Corasick automaton. An entry counts where a word starts with it, unless
an exception phrase covers it. The summed weights and their share of the
text's length give a probability.

The lexicon is learned from labelled documents: entries are words and word
beginnings that are far more frequent among toxic texts than among others.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import logistic
from quarry.session import materialize, read_table

#: Most labelled documents that a lexicon is learned from, taken in hash order of their ids.
SAMPLE_ROWS = 10_000
#: Parts that the sample is worked on in, so that the term lists of one fit a task.
SAMPLE_PARTS = 64
THRESHOLD = 0.7
#: Word beginnings of these lengths may become entries, besides whole words.
STEM_LENGTHS = range(4, 9)

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁԛԝһвкмнтαεορτυχικνβ", "aeopcyxijsdqwhbkmhtaeoptuxiknb")
#: Digits and signs written for letters inside words.
WRITTEN_FOR = str.maketrans("013457@$", "oieastas")
_SIGNS = re.compile("[013457@$]+")
_LETTERS = re.compile(r"[^\W\d_]+")

#: Ordinary phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clownfish", "circus clown",
              "pathetic fallacy", "sympathetic", "idiot-proof", "idiot proof", "loser's bracket", "losers bracket",
              "pond scum", "soap scum", "kill switch", "dumb terminal", "dumbbell")


def _as_letters(run: re.Match) -> str:
    """The letters that a run of digits and signs stands for, if it begins or ends a word with letters or is inside one."""
    before, after = run.string[run.start() - 1:run.start()], run.string[run.end():run.end() + 1]
    if after.isalpha() or before.isalpha() and not after.isalnum() and run[0].isdigit():
        return run[0].translate(WRITTEN_FOR)
    return run[0]


def fold(text: str) -> str:
    """Lower-case text with look-alike letters and digit substitutions undone; accents stay."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if re.search("[Ͱ-ԯ]", text):
            text = text.lower().translate(LOOK_ALIKES)
    return _SIGNS.sub(_as_letters, text.lower())


def candidate_terms(folded: str) -> set[str]:
    """Words of at least two letters and their longer beginnings, the latter marked by a trailing ``*``."""
    words = {w for w in _LETTERS.findall(folded) if len(w) >= 2}
    return words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if n <= len(w)}


@dataclass
class Lexicon:
    """Entry weights (``stem*`` matches any word that starts so), exception phrases and the calibration."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    calibration: list[float] = field(default_factory=lambda: [1.0, 1.0, -3.0])

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}  # rebuilt in each worker

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            # What an entry's letters mean as an exception, as a whole word and as a beginning.
            entries = {phrase: [True, 0.0, 0.0] for phrase in self.exceptions}
            for term, weight in self.weights.items():
                entries.setdefault(term.rstrip("*"), [False, 0.0, 0.0])[1 + term.endswith("*")] = weight
            found = ahocorasick.Automaton()
            for letters, meaning in entries.items():
                found.add_word(letters, (len(letters), *meaning))
            if len(found):
                found.make_automaton()
            self._automaton = found
        return self._automaton

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Summed entry weights, and the same per word, both on a log scale."""
        if not text or not len(self.automaton()):
            return 0.0, 0.0
        folded = fold(text)
        excused, hits = set(), {}
        for end, (size, excuses, as_word, as_beginning) in self.automaton().iter(folded):
            start = end + 1 - size
            if excuses:
                excused.update(range(start, end + 1))
            if start == 0 or not folded[start - 1].isalpha():
                whole = end + 1 == len(folded) or not folded[end + 1].isalpha()
                hits[start] = max(hits.get(start, 0.0), as_beginning, as_word if whole else 0.0)
        total = sum(w for s, w in hits.items() if s not in excused)
        return math.log1p(total), math.log1p(100 * total / (1 + len(text) / 6))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return float(logistic.predict(np.array(self.calibration), np.array([self.evidence(text)]))[0])

    def scores(self, text: F.Column) -> F.Column:
        """Score column of a text column; null and empty texts get the score of no evidence."""
        @F.arrow_udf("double")
        def compute(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t.as_py()) for t in texts], pa.float64())
        return compute(text)


def _term_lists(text: F.Column) -> F.Column:
    @F.arrow_udf("array<string>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(candidate_terms(fold(t.as_py() or ""))) for t in texts], pa.list_(pa.string()))
    return compute(text)


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS,
                  sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn entry weights and calibration from ``labelled(doc_id, text, toxic)``.

    At most ``sample_rows`` rows are used; equal texts count once, and rows
    without a label are left out. A term's
    weight is its log odds among toxic texts; it is kept if that many toxic
    texts would be very unlikely by chance. Of a word's beginnings, the
    shortest one that is as good as any longer one is kept. The sample bounds
    the number of entries, as each needs three toxic texts.
    """
    sample = materialize(labelled.where("toxic is not null")
                         .select("text", F.col("toxic").cast("int").alias("toxic"))
                         .limit(sample_rows).dropDuplicates(["text"]).repartition(SAMPLE_PARTS, "text"))
    n_bad, n_all = (int(v or 0) for v in sample.agg(F.sum("toxic"), F.count("*")).first())
    prior = (n_bad + 0.5) / (n_all + 1)
    # Evidence of a term seen in b toxic and g other texts: log-likelihood ratio of its own rate against the overall one.
    rate = F.expr("(b + 0.5) / (b + g + 1)")
    gain = F.col("b") * F.log(rate / prior) + F.col("g") * F.log((1 - rate) / (1 - prior))
    terms = (sample.select("toxic", F.explode(_term_lists(F.col("text"))).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("b"), F.sum(1 - F.col("toxic")).alias("g"))
             .where(rate > 0.75).withColumn("gain", gain).where("b >= 3 and gain >= 5")
             .orderBy(F.desc("gain"), F.length("term"), "term").collect())
    weights: dict[str, float] = {}
    for t in terms:
        if not any(t.term[:n] + "*" in weights for n in STEM_LENGTHS):
            weights[t.term] = math.log((t.b + 0.5) / (t.g + 0.5)) - math.log(prior / (1 - prior))
    lexicon = Lexicon(weights, exceptions)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([list(lexicon.evidence(t.as_py())) for t in texts], pa.list_(pa.float64()))

    rows = sample.select("toxic", evidence("text").alias("x")).collect()
    if rows:
        lexicon.calibration = logistic.fit(np.array([r.x for r in rows]), np.array([r.toxic for r in rows], float)).tolist()
    return lexicon


def held_out() -> F.Column:
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.coalesce(F.expr("crc32(cast(doc_id as string)) % 3 = 1"), F.lit(False))


def lexicon_from(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """The lexicon learned from ``labels(doc_id, toxic)`` of those ``docs`` that are not held out."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_ROWS)
    return learn_lexicon(docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score, whether its label was held out, and the decision at the threshold."""
    docs = read_table(spark, base_dir, "documents")
    lexicon = lexicon_from(docs, read_table(spark, base_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), lexicon.scores(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below the threshold, all columns as they are."""
    return docs.where(lexicon.scores(F.col("text")) < threshold)
