import random
from collections import Counter

import pytest

from quarry.operators.together import shared_owners
from quarry.plans import films
from tests.oracle import assert_same

CASES = [
    (films.current_ratings_build, films.CURRENT_RATINGS_BUILD_SQL),
    (films.film_rating_summary, films.FILM_RATING_SUMMARY_SQL),
    (films.film_title_sort, films.FILM_TITLE_SORT_SQL),
    (films.most_rated_films, films.MOST_RATED_FILMS_SQL),
    (films.film_title_contains, films.FILM_TITLE_CONTAINS_SQL),
    (films.unrated_films_for_user, films.UNRATED_FILMS_FOR_USER_SQL),
    (films.rating_exact_dedup, films.RATING_EXACT_DEDUP_SQL),
    (films.rating_distinct_counts, films.RATING_DISTINCT_COUNTS_SQL),
    (films.film_also_liked, films.FILM_ALSO_LIKED_SQL),
    (films.film_index_roundtrip, films.FILM_INDEX_ROUNDTRIP_SQL),
    (films.rating_prediction_rmse, films.RATING_PREDICTION_RMSE_SQL),
    (films.current_star_histogram, films.CURRENT_STAR_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _made_up_log(spark):
    # Made-up rating rows: a re-rating, a late load with an older time, an
    # exact repeat, invalid stars and a tie on rated_at.
    import datetime as dt
    t = lambda d, h=0: dt.datetime(2025, 1, d, h)
    rows = [
        (1, 10, 4, t(1), t(2)), (1, 10, 2, t(3), t(4)), (1, 10, 5, t(2), t(5)),
        (2, 10, 3, t(1), t(2)), (2, 10, 3, t(1), t(2)), (2, 11, None, t(3), t(4)),
        (2, 11, 0, t(4), t(5)), (3, 12, 1, t(2), t(3)), (3, 12, 4, t(2), t(6)),
    ]
    return spark.createDataFrame(rows, "user_id bigint, film_id bigint, stars int, rated_at timestamp, "
                                       "loaded_at timestamp")


def test_store_takes_up_new_nights_and_late_rows(spark, tmp_path):
    from pyspark.sql import functions as F
    from quarry.operators.ratings import RatingStore, current_ratings
    log = _made_up_log(spark)
    nights = sorted(r[0] for r in log.select(F.to_date("loaded_at")).distinct().collect())
    store = RatingStore(spark, str(tmp_path / "store"))
    for last in nights:  # one run a night
        part = log.where(F.to_date("loaded_at") <= last)
        assert sorted(store.load(part).collect()) == sorted(current_ratings(part).collect())
    written = len(store.table.log())
    assert sorted(store.load(log).collect()) == sorted(current_ratings(log).collect())
    assert len(store.table.log()) == written  # nothing new, nothing written
    late = log.union(log.where(F.to_date("loaded_at") == nights[0]).limit(1).withColumn("film_id", F.lit(99).cast("bigint")).withColumn("stars", F.lit(4)))
    assert sorted(store.load(late).collect()) == sorted(current_ratings(late).collect())
    assert store.current().where("film_id = 99").count() == 1


def test_rerun_changes_nothing(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(films.current_ratings_build(spark, odd, store_path=store).collect())
    again = sorted(films.current_ratings_build(spark, odd, store_path=store).collect())
    assert first == again


def test_raters_estimate_within_bounds(spark, sf001):
    from tests.oracle import duck
    exact = dict(duck(sf001, "SELECT film_id, count(DISTINCT user_id) FROM film_ratings GROUP BY 1"))
    est = {r.film_id: r.approx_users for r in films.film_raters_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[f] - exact[f]) / exact[f] for f in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(est[f] - exact[f]) <= 0.05 * exact[f] for f in exact if exact[f] <= 1000)


def test_histogram_by_year(spark, odd, sf001):
    for base in (odd, sf001):
        assert_same(films.film_rating_histogram_by_year(spark, base), base, films.FILM_RATING_HISTOGRAM_BY_YEAR_SQL)


def test_items_shared_by_owners_in_blocks(spark):
    rnd = random.Random(5)
    owned = {(u, i) for u in range(60) for i in rnd.sample(range(40), rnd.choice([0, 1, 5, 40]))}
    want = Counter((a, b) for u, a in owned for v, b in owned if u == v and a != b)
    table = spark.createDataFrame(sorted(owned), "owner int, item int")
    for held in (40 * 40, 40 * 7, 1):
        assert {(r.item, r.other): r.n_both for r in shared_owners(table, "owner", "item", 40, held).collect()} == want
    assert shared_owners(table.where("false"), "owner", "item", 0).count() == 0


def test_only_the_most_similar_items_are_handed_on(spark):
    rnd = random.Random(6)
    owned = {(u, i) for u in range(80) for i in rnd.sample(range(40), rnd.choice([0, 1, 5, 12]))}
    owners = {i: {u for u, j in owned if i == j} for i in range(40)}
    want = {}
    for a in owners:
        similar = [(-len(owners[a] & owners[b]) / len(owners[a] | owners[b]), b) for b in owners if a != b and owners[a] & owners[b]]
        want[a] = {(b, len(owners[a] & owners[b])) for _, b in sorted(similar)[:3]}
    table = spark.createDataFrame(sorted(owned), "owner int, item int")
    for held, parts in ((1000, 1), (len(owned) // 3, 4)):
        found = {}
        for r in shared_owners(table, "owner", "item", 40, held, best=3).collect():
            found.setdefault(r.item, set()).add((r.other, r.n_both))
        assert all(found[a] >= want[a] and len(found[a]) <= 3 * parts for a in owners)
