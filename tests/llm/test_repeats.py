"""Repeated passages, suffix ranks, spelling variants and hard negatives against brute force on rows made up for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import negatives, spelling
from quarry.llm.repeats import document_repeats, remove_repeats, shared_prefixes, suffix_ranks
from quarry.session import read_table


def plain_removal(texts, window):
    """(bytes, removed, runs, rest) per text, looking at every stretch."""
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        change = np.zeros(len(t) + 1, np.int64)
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                change[i] += 1
                change[i + window] -= 1
        gone = np.cumsum(change)[:-1] > 0
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield len(t), int(gone.sum()), runs, np.frombuffer(t, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("seed", range(2))
def test_every_repeated_stretch_is_removed(spark, seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choice("ab cé") for _ in range(rng.randint(5, 150))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "a" * 300), (7, "a" * 39), (7, "xy" * 100), (8, parts[0] * 3), (8, parts[0] * 3)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), window=40).collect()
    want = plain_removal([(t or "").encode() for _, t in rows], 40)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (str(i), *w) for (i, _), w in zip(rows, want, strict=True))


def test_repeats_of_a_whole_table(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").collect()
    want = plain_removal([(d.text or "").encode() for d in docs], 400)
    got = {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, sf001).collect()}
    assert got == {d.doc_id: (n, gone, runs, hashlib.sha256(rest).hexdigest()) for d, (n, gone, runs, rest) in zip(docs, want, strict=True)}


def test_ids_may_be_texts(spark):
    docs = spark.createDataFrame([("a", "x" + "0123456789" * 5), ("b", "y" + "0123456789" * 5)], "doc_id string, text string")
    assert {(r.doc_id, bytes(r.kept)) for r in remove_repeats(docs, window=40).collect()} == {("a", b"x"), ("b", b"y")}


def test_no_documents_have_no_repeats(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string, n_spans int")).count() == 0


def test_suffix_ranks_and_shared_prefixes(spark):
    rng = random.Random(3)
    strings = [[rng.randint(1, 2) for _ in range(rng.randint(1, 30))] for _ in range(40)] + [[5] * 25, [5] * 24, [9]]
    suffixes = sorted(s[i:] for s in strings for i in range(len(s)))
    table = spark.createDataFrame(list(enumerate(strings)), "sid bigint, s array<bigint>")
    got = {r.sid: r.r for r in suffix_ranks(table).collect()}
    assert got == {sid: [1 + suffixes.index(s[i:]) for i in range(len(s))] for sid, s in enumerate(strings)}
    starts = Counter(tuple(s[i:i + 7]) for s in strings for i in range(len(s) - 6))
    assert {tuple(r) for r in shared_prefixes(table, 7).collect()} == {
        (sid, i) for sid, s in enumerate(strings) for i in range(len(s) - 6) if starts[tuple(s[i:i + 7])] > 1}


def one_apart(words):
    """For every word, the others that differ by one letter."""
    patterns, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            patterns[w[:i] + "*" + w[i + 1:]].add(w)
            if (shorter := w[:i] + w[i + 1:]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for same in patterns.values():
        for w in same:
            near[w] |= same - {w}
    return near


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 7])
def test_near_words_even_if_halves_are_split(spark, index_words):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(300)} | {"x" * 200, "x" * 201}
    counts = {w: rng.randint(1, 3) for w in words}
    near = one_apart(words)
    got = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n bigint"), index_words).collect()
    assert {r.word: (r.n_near, -r.form_n, r.form) for r in got} == {w: (len(s), *min((-counts[o], o) for o in s)) for w, s in near.items() if s}


def test_forms_are_followed_to_the_last(spark):
    docs = [("separate " * 300,), ("seperate " * 20 + "Seperat seperat, saparate",), (None,), ("",), ("ÄÄÄÄÄÄÄÄ ääääääää",)]
    counts = spelling.word_counts(spark.createDataFrame(docs, "text string"))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(counts).collect()}
    assert got == {"separate": (None, "separate", 300, 1, None), "seperate": ("separate", "separate", 20, 2, 300),
                   "seperat": ("seperate", "separate", 2, 1, 20)}
    assert spelling.spelling_variants(counts.where("false")).count() == 0


def plain_negatives(rows, anchors):
    """Hard negatives of ``{id: (label, vector)}`` by sorting all scores."""
    out = set()
    for a in anchors:
        label, v = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in rows.items() if i != a)
        for minus, p, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            out |= {(a, p, k + 1, i, -minus, -s) for k, (s, i, _) in enumerate(fits)}
    return out


def test_hard_negatives_with_odd_vectors_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 5)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.6) for x in rng.choice(centres)], rng.randrange(3)) for i in range(300)]
    rows += [(1000 + i, centres[0], i % 2) for i in range(80)]
    odd = [(2000, None, 1), (2001, [1.0, None], 1), (2002, [math.nan] * 20, 1), (2003, [math.inf] * 20, 1), (2004, [1.0] * 20, None), (None, [1.0] * 20, 1)]
    table = spark.createDataFrame(rows + odd + rows[:9], "vec_id bigint, embedding array<double>, label int")
    vectors = negatives.usable_vectors(table, scale=64)
    got = negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0")).collect()
    whole = {i: (label, [math.floor(64 * x) for x in v]) for i, v, label in rows}
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_negatives(whole, [i for i in whole if i % 20 == 0])
    assert negatives.hard_negatives(vectors.where("false"), vectors.where("false")).count() == 0


def test_scanning_strikes_out_most_candidates_early():
    rng = np.random.default_rng(1)
    columns = rng.integers(-50, 50, (40, 2000)) * (np.arange(40) < 8)[:, None]
    query = np.where(np.arange(40) < 8, 100, 1)
    rows, scores = negatives.scan(columns, columns.min(1), columns.max(1), query, np.arange(2000), np.array([[-10**9, 10**9]]), 3)
    exact = query @ columns
    assert len(rows) < 10 and set(np.sort(exact)[-3:]) <= set(scores) and (exact[rows] == scores).all()
