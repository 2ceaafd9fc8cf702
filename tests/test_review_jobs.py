import collections
import math
import re

import pytest

from quarry.functions.text import english_stop_words
from quarry.plans import reviews
from tests.murmur3 import murmur3_32
from tests.oracle import assert_same, duck

CASES = [
    (reviews.review_word_normalize, reviews.REVIEW_WORD_NORMALIZE_SQL),
    (reviews.review_train_test_split, reviews.REVIEW_TRAIN_TEST_SPLIT_SQL),
    (reviews.review_label_filter, reviews.REVIEW_LABEL_FILTER_SQL),
    (reviews.review_length_by_label, reviews.REVIEW_LENGTH_BY_LABEL_SQL),
    (reviews.review_length_regression, reviews.REVIEW_LENGTH_REGRESSION_SQL),
    (reviews.regression_fit_metrics, reviews.REGRESSION_FIT_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, digits=7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, digits=7)


def _java_tokens(text: str) -> list[str]:
    """Brute-force whitespace tokens: split at each whitespace char, drop trailing empties."""
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts if text else [""]


@pytest.fixture(scope="module")
def brute(odd):
    rows = duck(odd, "SELECT DISTINCT review_id, review FROM film_reviews WHERE review IS NOT NULL")
    stop = set(english_stop_words())
    tokens = {rid: _java_tokens(text) for rid, text in rows}
    refined = {rid: [t for t in toks if t not in stop] for rid, toks in tokens.items()}
    return tokens, refined


def test_tokenize_and_stop_words(spark, odd, brute):
    tokens, refined = brute
    got = {r.review_id: list(r.tokens) for r in reviews.review_tokenize(spark, odd).collect()}
    assert got == tokens
    got = {r.review_id: list(r.refined) for r in reviews.review_stopword_removal(spark, odd).collect()}
    assert got == refined


def test_length_tokens(spark, odd, brute):
    _, refined = brute
    got = {r.review_id: r.n_tokens for r in reviews.review_length_tokens(spark, odd).collect()}
    assert got == {k: len(v) for k, v in refined.items()}


def test_term_counts_and_tf_idf(spark, odd, brute):
    _, refined = brute
    want = {(rid, t): n for rid, toks in refined.items() for t, n in collections.Counter(toks).items()}
    got = {(r.review_id, r.term): r.n for r in reviews.review_term_counts(spark, odd).collect()}
    assert got == want
    n_docs = len(refined)
    df = collections.Counter(t for toks in refined.values() for t in set(toks))
    weights = {(r.review_id, r.term): r.weight for r in reviews.review_tf_idf(spark, odd).collect()}
    assert set(weights) == set(want)
    for key, n in want.items():
        assert math.isclose(weights[key], n * math.log((n_docs + 1) / (df[key[1]] + 1)), rel_tol=1e-9, abs_tol=1e-12)


def test_hashed_term_counts(spark, odd, brute):
    _, refined = brute
    want = collections.Counter()
    for rid, toks in refined.items():
        for t in toks:
            want[(rid, murmur3_32(t.encode("utf-8"), 42) % (1 << 18))] += 1
    got = {(r.review_id, r.bucket): r.n for r in reviews.review_hashed_term_counts(spark, odd).collect()}
    assert got == dict(want)


def test_random_sample_is_repeatable(spark, sf001):
    a = reviews.review_random_sample(spark, sf001)
    ids = [r.review_id for r in a.collect()]
    assert len(ids) == 10 and len(set(ids)) == 10
    b = reviews.review_random_sample(spark, sf001).repartition(3)
    assert sorted(ids) == sorted(r.review_id for r in b.collect())


def test_split_share(spark, sf001):
    sides = [r.side for r in reviews.review_train_test_split(spark, sf001).collect()]
    if len(sides) >= 1000:
        assert 0.22 <= sides.count("test") / len(sides) <= 0.28


def test_split_is_complete_and_independent_of_partitioning(spark, sf001):
    from pyspark.sql import functions as F
    from quarry.operators.sampling import split_side
    base = reviews.review_train_test_split(spark, sf001)
    ids = reviews.reviews(spark, sf001).select("review_id").distinct()
    again = ids.repartition(13).select("review_id", split_side(F.col("review_id"), 0.75, 42).alias("side"))
    a = {r.review_id: r.side for r in base.collect()}
    b = {r.review_id: r.side for r in again.collect()}
    assert a == b and len(a) == ids.count() and set(a.values()) <= {"train", "test"}
