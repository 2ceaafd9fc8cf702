"""Planted data with known answers for the model layer."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.ml import cluster
from quarry.ml.recommend import fit_als, recommend_unseen
from quarry.operators import metrics


def test_kmeans_finds_three_blobs_and_the_elbow(spark):
    rnd = random.Random(7)
    centres = [(0, 0, 0, 0), (10, 10, 0, 0), (0, 10, 10, 10)]
    rows = [(i, *[c + rnd.uniform(-0.5, 0.5) for c in centre]) for i, centre in enumerate(centres) for _ in range(60)]
    df = spark.createDataFrame(rows, "blob int, a double, b double, c double, d double")
    pts = cluster.points(df, ["a", "b", "c", "d"])
    model = cluster.fit_kmeans(pts, 3)
    pairs = {(r.blob, r.prediction) for r in model.transform(pts).select("blob", "prediction").distinct().collect()}
    assert len(pairs) == 3 and len({p for _, p in pairs}) == 3
    sse = dict(cluster.elbow(pts, [2, 3, 4]))
    assert sse[2] - sse[3] > 10 * (sse[3] - sse[4])


def test_als_learns_two_taste_groups_and_never_recommends_seen_items(spark):
    # Made-up ratings: users 1-20 like items 1-10, users 21-40 like items 11-20;
    # each user rates 12 items, and user 99 is unknown to the model.
    rnd = random.Random(3)
    rows = []
    for u in range(1, 41):
        liked = range(1, 11) if u <= 20 else range(11, 21)
        for i in rnd.sample(range(1, 21), 12):
            rows.append((u, i, 5.0 if i in liked else 1.0))
    df = spark.createDataFrame(rows, "user_id int, film_id int, stars double")
    train, test = df.randomSplit([0.8, 0.2], seed=1)
    model = fit_als(train, "user_id", "film_id", "stars", max_iter=15, reg=0.05)
    scored = model.transform(test.unionByName(spark.createDataFrame([(99, 1, 3.0)], df.schema)))
    assert scored.where("user_id = 99").count() == 0
    als_rmse = metrics.rmse(scored, "stars", "prediction").collect()[0].rmse
    mean = train.agg(F.avg("stars")).collect()[0][0]
    base = metrics.rmse(test.withColumn("p", F.lit(mean)), "stars", "p").collect()[0].rmse
    assert als_rmse < base
    full = fit_als(df, "user_id", "film_id", "stars", max_iter=15, reg=0.05)
    recs = recommend_unseen(full, df, "user_id", "film_id", 5).collect()
    seen = {(r.user_id, r.film_id) for r in df.collect()}
    assert not any((r.user_id, r.film_id) in seen for r in recs)
    per_user = {}
    for r in recs:
        per_user.setdefault(r.user_id, []).append(r.film_id)
    assert all(len(v) == 5 for v in per_user.values()) and len(per_user) == 40


def test_least_squares_recovers_a_line(spark):
    df = spark.createDataFrame([(float(x), 3.0 * x + 2.0) for x in range(50)], "x double, y double")
    r = df.agg(F.regr_slope("y", "x").alias("s"), F.regr_intercept("y", "x").alias("i"),
               F.regr_r2("y", "x").alias("r2")).collect()[0]
    assert (r.s, r.i, r.r2) == (pytest.approx(3.0), pytest.approx(2.0), pytest.approx(1.0))


def test_linear_regression_recovers_five_coefficients(spark):
    from quarry.ml.regression import coefficients, fit_linear
    rnd = random.Random(11)
    true = [1.5, -2.0, 0.25, 4.0, -0.75]
    rows = []
    for _ in range(200):
        x = [rnd.uniform(-5, 5) for _ in true]
        rows.append((*x, sum(a * b for a, b in zip(true, x)) + 3.0))
    df = spark.createDataFrame(rows, "v1 double, v2 double, v3 double, v4 double, v5 double, y double")
    coef, intercept = coefficients(fit_linear(df, ["v1", "v2", "v3", "v4", "v5"], "y"))
    assert coef == [pytest.approx(c, abs=1e-6) for c in true] and intercept == pytest.approx(3.0, abs=1e-6)
