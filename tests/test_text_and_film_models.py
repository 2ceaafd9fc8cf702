from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes as StandardNaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from quarry.ml import recommend
from quarry.ml.text import NaiveBayes
from quarry.plans import film_models, mail, reviews, visit_models
from tests.oracle import assert_same


def test_mail_stats(spark, sf001, odd):
    assert_same(mail.mail_message_stats(spark, sf001), sf001, mail.MAIL_MESSAGE_STATS_SQL)
    assert_same(mail.mail_message_stats(spark, odd), odd, mail.MAIL_MESSAGE_STATS_SQL)


def test_naive_bayes(spark, sf001):
    rows = mail.mail_spam_naive_bayes(spark, sf001).collect()
    ids = [r.message_id for r in rows]
    assert len(ids) == len(set(ids))
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc >= (0.95 if len(rows) >= 200 else 0.8)


def test_sentiment_classifier(spark, sf001):
    rows = reviews.review_sentiment_classifier(spark, sf001).collect()
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc >= (0.85 if len(rows) >= 200 else 0.6)


def test_als(spark, sf001):
    report = {}
    df = film_models.film_rating_als(spark, sf001, report)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "int", "float"]
    rows = df.collect()
    assert rows and all(r.prediction >= 0 for r in rows)
    assert report["dropped"] >= 0 and report["rmse"] is not None


def test_recommendations(spark, sf001):
    from tests.oracle import duck
    df = film_models.film_recommend_unseen(spark, sf001)
    assert df.dtypes == [("user_id", "bigint"), ("rank", "int"), ("film_id", "bigint"), ("title", "string"),
                         ("score", "float")]
    recs = df.collect()
    seen = set(duck(sf001, "SELECT DISTINCT user_id, film_id FROM film_ratings"))
    assert not any((r.user_id, r.film_id) in seen for r in recs)
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    # candidates: films with a current rating that the user has no row for
    candidates = dict(duck(sf001, """
        WITH rated AS (SELECT DISTINCT film_id FROM film_ratings WHERE stars BETWEEN 1 AND 5),
        users AS (SELECT DISTINCT user_id FROM film_ratings WHERE stars BETWEEN 1 AND 5),
        seen AS (SELECT DISTINCT user_id, film_id FROM film_ratings)
        SELECT u.user_id, (SELECT count(*) FROM rated) - count(s.film_id)
        FROM users u LEFT JOIN seen s ON s.user_id = u.user_id AND s.film_id IN (SELECT film_id FROM rated)
        GROUP BY u.user_id"""))
    assert set(by_user) <= set(candidates)
    for user, n in candidates.items():
        assert len(by_user.get(user, [])) == min(5, n)


def test_recommendations_for_large_ids_and_chosen_users(spark, tmp_path):
    # Made-up ratings with ids beyond 32 bits.
    import datetime as dt
    day, base = dt.datetime(2025, 1, 1), 5_000_000_000
    rows = [(base + u, base + f, 1 + (u * f) % 5, day, day) for u in range(12) for f in range(15) if (u + f) % 3]
    spark.createDataFrame(rows, "user_id bigint, film_id bigint, stars int, rated_at timestamp, loaded_at timestamp").write.parquet(str(tmp_path / "film_ratings.parquet"))
    spark.createDataFrame([(base + f, f"Film {f}") for f in range(15)], "film_id bigint, title string").write.parquet(str(tmp_path / "films.parquet"))
    everyone = film_models.film_recommend_unseen(spark, str(tmp_path), k=3).collect()
    rated = {(u, f) for u, f, *_ in rows}
    assert len(everyone) == 36 and not any((r.user_id, r.film_id) in rated for r in everyone)
    one = film_models.film_recommend_chosen_users(spark, str(tmp_path), k=3, chosen=spark.createDataFrame([(base + 4,)], "user_id bigint")).collect()
    assert [(r.rank, r.film_id) for r in sorted(one)] == [(r.rank, r.film_id) for r in sorted(everyone) if r.user_id == base + 4]
    assert film_models.film_rating_als(spark, str(tmp_path)).where(f"user_id < {base}").count() == 0


def test_recommendations_are_held_against_popularity(spark, sf0001):
    got = film_models.film_recommend_evaluation(spark, sf0001).collect()
    current = film_models.current_ratings(film_models.ratings(spark, sf0001)).collect()
    by_user = {}
    for r in current:
        by_user.setdefault(r.user_id, []).append(r)
    held = {u: max((r.rated_at, r.film_id) for r in rows if r.stars >= 4)[1]
            for u, rows in by_user.items() if len(rows) > 1 and any(r.stars >= 4 for r in rows)}
    train = {(r.user_id, r.film_id) for r in current if held.get(r.user_id) != r.film_id}
    n = Counter(f for _, f in train)
    order = sorted(n, key=lambda f: (-n[f], f))
    ranks = [[f for f in order if (u, f) not in train].index(h) + 1 for u, h in held.items() if h in n]
    assert [(r.k, r.n_users, r.hits_popular) for r in got] == [(k, len(held), sum(x <= k for x in ranks)) for k in range(1, 11)]
    assert all(a.hits_model <= b.hits_model <= len(held) for a, b in zip(got, got[1:]))


def test_few_pairs_are_scored_for_exact_recommendations(spark):
    rng = np.random.default_rng(2)
    items = rng.normal(size=(6000, 8)) * rng.pareto(2, size=(6000, 1))
    users = rng.normal(size=(50, 8))
    model = SimpleNamespace(
        itemFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, features array<float>"),
        userFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "id int, features array<float>"))
    scores = users.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T
    seen = {(u, int(i)) for u in range(50) for i in np.argsort(-scores[u])[:u]}
    table = spark.createDataFrame(sorted(seen), "u int, i int")
    best = {u: [int(i) for i in np.argsort(-scores[u]) if (u, int(i)) not in seen][:5] for u in range(50)}
    for at_a_time in (recommend.ITEMS_AT_A_TIME, 700):
        got = recommend.recommend_unseen(model, table, "u", "i", 5, at_a_time=at_a_time).orderBy("u", "rank").collect()
        assert [(r.u, r.rank, r.i) for r in got] == [(u, k + 1, i) for u in range(50) for k, i in enumerate(best[u])]
        scored = recommend.search_unseen(model, table, "u", "i", 5, at_a_time=at_a_time).agg({"n_scored": "sum"}).first()[0]
        assert scored < 0.5 * 50 * 6000


def test_search_for_the_place_of_one_item_stops_early(spark):
    rng = np.random.default_rng(3)
    items, users = rng.uniform(size=(6000, 8)), rng.uniform(size=(60, 8))
    model = SimpleNamespace(
        itemFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, features array<float>"),
        userFactors=spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "id int, features array<float>"))
    scores = users.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T
    order = np.argsort(-scores)
    seen = spark.createDataFrame([(u, int(order[u, 0])) for u in range(60)], "u int, i int")
    # Places 1 to 20 among unseen items, an item far down and one that the model does not know; the last user seeks none.
    place = {u: [*range(1, 21), 3000][u % 21] for u in range(58)}
    sought = {u: int(order[u, p]) for u, p in place.items()} | {58: 9999}
    table = spark.createDataFrame(sorted(sought.items()), "u int, i int")
    for at_a_time in (recommend.ITEMS_AT_A_TIME, 700):
        got = recommend.recommend_unseen(model, seen, "u", "i", 10, at_a_time=at_a_time, sought=table).collect()
        assert {r.u: r.rank for r in got if sought[r.u] == r.i} == {u: p for u, p in place.items() if p <= 10}
        few, every = (recommend.search_unseen(model, seen, "u", "i", 10, table.select("u"), at_a_time, s).agg({"n_scored": "sum"}).first()[0]
                      for s in (table, None))
        assert few < 0.8 * every


def test_naive_bayes_as_a_table_predicts_like_the_standard_model(spark, sf001, tmp_path):
    rows = mail.messages(spark, sf001).select(
        "message_id", mail.message_words().alias("words"), (F.col("folder") == "spam").cast("double").alias("label"))
    train, test = rows.where("message_id % 4 != 0"), rows.where("message_id % 4 = 0")
    counts = CountVectorizer(inputCol="words", outputCol="features", minDF=1.0, vocabSize=1 << 20).fit(train)
    standard = StandardNaiveBayes(smoothing=1.0).fit(counts.transform(train)).transform(counts.transform(test))
    ours = NaiveBayes.fit(train, "words", "label")
    ours.save(str(tmp_path / "model"))
    got = {r.message_id: r.prediction for r in NaiveBayes.load(spark, str(tmp_path / "model")).predict(test, "message_id", "words").collect()}
    assert got == {r.message_id: r.prediction for r in standard.collect()}
    empty = NaiveBayes.fit(train.where("false"), "words", "label")
    assert {r.prediction for r in empty.predict(test, "message_id", "words").collect()} == {None}


@pytest.mark.parametrize("job", [film_models.film_recommend_unseen, film_models.film_recommend_chosen_users,
                                 visit_models.cluster_sizes, visit_models.cluster_engine_counts], ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, odd, tmp_path, job):
    for name in ("film_ratings", "films", "film_reviews", "site_visits"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).columns == job(spark, odd).columns
    assert job(spark, str(tmp_path)).count() == 0
