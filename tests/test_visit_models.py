from pyspark.sql import functions as F

from quarry.plans import visit_models
from tests.oracle import duck


def _accuracy(rows):
    return sum(1 for r in rows if r.prediction == r.status) / len(rows)


def test_logit_learns(spark, sf001):
    report = {}
    rows = visit_models.visit_status_logit(spark, sf001, report).collect()
    assert "coefficients" in report
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in rows)
    majority = max(sum(r.status for r in rows), sum(1 - r.status for r in rows)) / len(rows)
    assert _accuracy(rows) >= 0.78 and _accuracy(rows) >= majority + 0.05


def test_forest_learns(spark, sf001):
    rows = visit_models.visit_status_forest(spark, sf001).collect()
    majority = max(sum(r.status for r in rows), sum(1 - r.status for r in rows)) / len(rows)
    assert _accuracy(rows) >= 0.78 and _accuracy(rows) >= majority + 0.05


def test_reloaded_forest_predicts_the_same(spark, sf001):
    row = visit_models.forest_model_reload(spark, sf001).collect()[0]
    n_age = duck(sf001, "SELECT count(*) FROM site_visits WHERE age IS NOT NULL")[0][0]
    assert row.n_scored == row.n_equal == n_age


def test_clusters(spark, sf001):
    n_age = duck(sf001, "SELECT count(*) FROM site_visits WHERE age IS NOT NULL")[0][0]
    sizes = {r.cluster: r.n for r in visit_models.cluster_sizes(spark, sf001).collect()}
    assert set(sizes) == {0, 1, 2} and sum(sizes.values()) == n_age
    per_engine = visit_models.cluster_engine_counts(spark, sf001).groupBy("cluster").agg(F.sum("n").alias("n"))
    assert {r.cluster: r.n for r in per_engine.collect()} == sizes


def test_elbow(spark, sf001):
    sse = dict(visit_models.visit_kmeans_elbow(spark, sf001).collect())
    assert sorted(sse) == list(range(2, 10))
    assert sse[9] < sse[2] and all(v >= 0 for v in sse.values())


def test_kmeans_rows_sit_in_their_nearest_cluster(spark, sf001):
    rows = visit_models.visit_kmeans_clusters(spark, sf001).collect()
    pts = {}
    for r in rows:
        pts.setdefault(r.cluster, []).append((r.age, r.repeat_visitor, r.web_pages_viewed))
    assert sorted(pts) == [0, 1, 2]
    centres = {c: tuple(sum(p[i] for p in ps) / len(ps) for i in range(3)) for c, ps in pts.items()}

    def d2(p, c):
        return sum((a - b) ** 2 for a, b in zip(p, c))

    misplaced = sum(1 for c, ps in pts.items() for p in ps
                    if d2(p, centres[c]) > min(d2(p, q) for q in centres.values()) + 1e-9)
    assert misplaced <= 0.01 * len(rows)  # the procedure stops after at most 20 rounds
    everything = [p for ps in pts.values() for p in ps]
    mean = tuple(sum(p[i] for p in everything) / len(everything) for i in range(3))
    assert sum(d2(p, centres[c]) for c, ps in pts.items() for p in ps) <= sum(d2(p, mean) for p in everything)


def test_pages_regression_laws(spark, sf001):
    from quarry.plans import visits
    row = visit_models.visit_pages_regression(spark, sf001).collect()[0]
    n = visits.visits(spark, sf001).where("age is not null").count()
    assert row.n_train + row.n_test == n and 0.25 * n <= row.n_test <= 0.35 * n
    assert abs(row.r2_train - row.r2_test) < 0.15 and row.mse_test > 0
