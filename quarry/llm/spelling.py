"""Spelling variants: words of a corpus that differ by one letter from a far more frequent word.

If two words differ by one letter added, left out or replaced, one half of
each word stays as it is. Words are therefore dealt out by their halves. A
task builds an index of the words it got, delimited and sorted by suffix
(an FM-index, one over the words and one over the words read backwards), and
searches it from the delimiter on: the unchanged half exactly, then the other
half with one error, narrowing an interval of suffix ranks letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Letters that make up words.
LETTERS = "A-Za-zÀ-ÿ"
#: Words in one index, on average; halves shared by more words are split over several.
INDEX_WORDS = 20_000
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000


def word_counts(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """``(word, n)`` for the runs of letters in ``docs(text)`` of at least ``shortest`` letters, A-Z in lower case.

    Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(f"[{LETTERS}]{{{shortest},}}"), Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes leaves letters beyond ASCII alone.
                counts.update(runs.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield result()
                    counts = Counter()
        yield result()

    partial = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


class SuffixRanks:
    """Backward search over delimited words, given in sorted order without repeats.

    The state of a search is an interval of suffix ranks: the suffixes that
    begin with what has been read so far.
    """

    def __init__(self, words: list[str], alphabet: np.ndarray):
        text = np.frombuffer(("\n" + "".join(w + "\n" for w in words) + "\0").encode("utf-32-le"), np.uint32)
        codes = np.searchsorted(alphabet, text).astype(np.int64)
        self.n = len(codes)
        order = self._sorted_suffixes(codes)
        # Sorted pairs of (letter before a suffix, its rank): one lookup takes an interval on to the longer suffixes.
        self.steps = np.sort(codes[order - 1] * self.n + np.arange(self.n))

    @staticmethod
    def _sorted_suffixes(codes: np.ndarray) -> np.ndarray:
        rank, width = codes, 1
        while True:
            following = np.zeros_like(rank)
            following[:-width] = rank[width:] + 1
            key = rank * (len(codes) + 1 + int(codes.max())) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
            width *= 2
            if rank[order[-1]] == len(codes) - 1 or width >= len(codes):
                return order

    def extend(self, letter, low, high):
        """Intervals after reading ``letter`` before what has been read."""
        return np.searchsorted(self.steps, letter * self.n + low), np.searchsorted(self.steps, letter * self.n + high)


def one_error_matches(words: list[str], queries: list[str], tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, word)`` places of words one letter off a query but ending in its last ``tails[query]`` letters.

    ``words`` is sorted and without repeats.
    """
    flat = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
    alphabet = np.union1d(np.frombuffer("".join(["\0\n", *words]).encode("utf-32-le"), np.uint32), flat)
    index, flat = SuffixRanks(words, alphabet), np.searchsorted(alphabet, flat).astype(np.int64)
    starts = np.cumsum([0, *map(len, queries)])[:-1]
    letters = np.arange(2, len(alphabet))

    def read(query, left, low, high, until):
        """Reads the letters before place ``left`` exactly, down to place ``until``."""
        while True:
            alive = low < high
            query, left, low, high, until = (a[alive] for a in (query, left, low, high, until))
            more = np.flatnonzero(left > until)
            if not len(more):
                return query, left, low, high
            left[more] -= 1
            low[more], high[more] = index.extend(flat[starts[query[more]] + left[more]], low[more], high[more])

    query = np.arange(len(queries))
    left = np.array([len(q) for q in queries])
    low, high = index.extend(1, np.zeros(len(queries), np.int64), np.full(len(queries), index.n))
    query, left, low, high = read(query, left, low, high, left - tails)
    wrong = []
    while len(query):
        inner = left > 0
        wrong.append((query[inner], left[inner] - 1, low[inner], high[inner]))  # the word lacks this letter
        lows, highs = index.extend(letters[None], low[:, None], high[:, None])
        at, letter = np.nonzero(lows < highs)
        wrong.append((query[at], left[at], lows[at, letter], highs[at, letter]))  # the word has one letter more
        own = flat[np.minimum(starts[query] + np.maximum(left - 1, 0), len(flat) - 1)]
        other = inner[at] & (letters[letter] != own[at])
        wrong.append((query[at[other]], left[at[other]] - 1, lows[at[other], letter[other]], highs[at[other], letter[other]]))
        same = inner[at] & (letters[letter] == own[at])
        query, left, low, high = query[at[same]], left[at[same]] - 1, lows[at[same], letter[same]], highs[at[same], letter[same]]
    if not wrong:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    query, left, low, high = (np.concatenate(parts) for parts in zip(*wrong, strict=True))
    query, _, low, high = read(query, left, low, high, np.zeros_like(left))
    low, high = index.extend(1, low, high)
    # Suffixes that begin with a delimiter are ranked like the words after it; two ranks go to the end of the text.
    found = np.unique(np.stack([query, low - 2])[:, low < high], axis=1)
    return found[0], found[1]


def _near_words(rows: pa.Table) -> pa.Table:
    """For the searched words of one group: how many of its indexed words are one letter off, and the most frequent of them."""
    backwards, searched = rows.column("backwards")[0].as_py(), rows.column("searched").to_pylist()
    texts, tails, counts = (rows.column(c).to_pylist() for c in ("text", "tail", "n"))
    held = {(t, g): n for t, g, n, s in zip(texts, tails, counts, searched, strict=True) if not s}
    asked = [(t, g) for t, g, s in zip(texts, tails, searched, strict=True) if s]
    words, out = sorted({t for t, _ in held}), {}
    for start in range(0, len(asked) if words else 0, INDEX_WORDS):
        part = asked[start:start + INDEX_WORDS]
        found = one_error_matches(words, [t for t, _ in part], np.array([g for _, g in part]))
        for q, w in zip(*(f.tolist() for f in found), strict=True):
            (text, tail), word = part[q], words[w]
            # A word that keeps both halves, with a letter between them, is found from the back half only.
            if (word, tail) not in held or (backwards and word.startswith(text[:len(text) - tail])):
                continue
            n, plain = held[word, tail], word[::-1] if backwards else word
            near, top = out.get(text, (0, (0, "")))
            out[text] = near + 1, min(top, (-n, plain))
    return pa.table({"word": pa.array([t[::-1] if backwards else t for t in out], pa.string()),
                     "n_near": pa.array([near for near, _ in out.values()], pa.int64()),
                     "form_n": pa.array([-top[0] for _, top in out.values()], pa.int64()),
                     "form": pa.array([top[1] for _, top in out.values()], pa.string())})


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``(word, n_near, form_n, form)`` for words of ``vocabulary(word, n)`` with at least one other word one letter off.

    ``form`` is the most frequent of these, ``form_n`` its count; equal counts
    go by code points. Words need two letters or more.
    """
    size = F.length("word")

    def ends(text, backwards: bool, searched: bool, tail) -> F.Column:
        return F.struct(F.lit(backwards).alias("backwards"), F.lit(searched).alias("searched"), text.alias("text"),
                        tail.cast("int").alias("tail"))

    front, back = F.reverse("word"), F.col("word")
    # A word one letter longer or shorter splits elsewhere, so indexed words are dealt out under each half they may share.
    rows = [ends(front, True, True, F.floor(size / 2)), ends(back, False, True, F.ceil(size / 2))]
    rows += [ends(front, True, False, F.floor((size + d) / 2)) for d in (-1, 0, 1)]
    rows += [ends(back, False, False, F.ceil((size + d) / 2)) for d in (-1, 0, 1)]
    dealt = vocabulary.select("n", F.explode(F.array_distinct(F.array(*rows))).alias("r")).select("n", "r.*")
    dealt = materialize(dealt.withColumn("half", F.expr("right(text, tail)")))
    halves = ["backwards", "half"]
    crowded = dealt.where("not searched").groupBy(*halves).agg(F.ceil(F.count("*") / index_words).alias("parts")).where("parts > 1")
    dealt = dealt.join(crowded, halves, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.array(F.pmod(F.xxhash64("text"), "parts"))
    dealt = dealt.withColumn("part", F.explode(F.when(F.col("searched"), F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(own)))
    groups = -(-dealt.count() // index_words) or 1
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("half", "part"), F.lit(groups)))
    found = dealt.select("backwards", "task", "searched", "text", "tail", "n").groupBy("backwards", "task").applyInArrow(
        _near_words, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last word reached by going from form to form.

    Every round doubles the steps taken. Forms must not lead in a circle.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(further, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, shortest: int = 7, fewest: int = 2, dominance: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the words of ``counts(word, n)``.

    Words have at least ``shortest`` letters and ``fewest`` occurrences.
    ``n_near`` words differ from it by one letter; the most frequent of them is
    its ``form`` if that has at least ``dominance`` (over 1) times its
    occurrences, else null. ``root`` follows the forms to the last. An empty
    table gives no rows.
    """
    words = materialize(counts.where((F.length("word") >= shortest) & (F.col("n") >= fewest)).select("word", "n"))
    found = words.join(near_words(words), "word", "left")
    better = F.col("form_n") >= dominance * F.col("n")
    found = materialize(found.select("word", F.when(better, F.col("form")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
