"""K-means clustering of numeric points, and the elbow curve over k."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def points(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``features`` vector of the given numeric columns (as doubles)."""
    return VectorAssembler(inputCols=columns, outputCol="features").transform(rows)


def fit_kmeans(pts: DataFrame, k: int, seed: int = 42, max_iter: int = 20) -> KMeansModel:
    return KMeans(featuresCol="features", k=k, seed=seed, maxIter=max_iter,
                  distanceMeasure="euclidean").fit(pts)


def elbow(pts: DataFrame, ks: list[int], seed: int = 42, max_iter: int = 20,
          concurrent_fits: int = 4) -> list[tuple[int, float]]:
    """``(k, sse)`` per k; the points are persisted once and reused by every fit.

    The fits are independent, so up to ``concurrent_fits`` run as concurrent
    Spark jobs (the scheduler interleaves their small per-iteration stages).
    """
    cached = pts.select("features").persist()
    try:
        cached.count()
        with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
            costs = list(pool.map(lambda k: float(fit_kmeans(cached, k, seed, max_iter).summary.trainingCost), ks))
        return list(zip(ks, costs))
    finally:
        cached.unpersist()
