"""Models over labelled visits: conversion classifiers, a saved-and-reloaded
forest, and k-means clusters with their elbow curve."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import classify, cluster, regression
from quarry.operators import metrics
from quarry.operators.sampling import split_side
from quarry.plans.visits import CATEGORIES, complete_visits, fit_visit_encoders, visits, with_category_indexes
from quarry.session import materialize, scratch_path

SEED = 42
NUMERIC = ["age", "repeat_visitor", "web_pages_viewed"]


def with_side(rows: DataFrame, train_share: float = 0.75, seed: int = SEED) -> DataFrame:
    """A repeatable 'train'/'test' side from a hash of the whole row (copies share a side)."""
    key = F.xxhash64(*[F.col(c) for c in rows.columns])
    return rows.withColumn("side", split_side(key, train_share, seed))


def _numeric_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits(spark, base_dir).where(F.col("age").isNotNull()).select(
        *[F.col(c).cast("double").alias(f"{c}_d") for c in NUMERIC], *NUMERIC, "search_engine", "status")


def visit_status_logit(spark: SparkSession, base_dir: str, report: dict | None = None) -> DataFrame:
    """Logistic regression on one-hot categories and the numeric columns; scores held-out rows.

    The category encoders are learned from the training side only and the
    test side is encoded with them (unseen categories give all-zero slots).
    Vectors are sparse, so their size does not grow with the categories.
    """
    rows = with_side(complete_visits(spark, base_dir))
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    encoders = fit_visit_encoders(train)
    model = classify.logit_pipeline([f"{c}_idx" for c in CATEGORIES], NUMERIC, "status").fit(with_category_indexes(train, encoders))
    classify.report_coefficients(model, report)
    return classify.scored(model, with_category_indexes(test, encoders), "status")


def visit_threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each decision threshold of the conversion model would catch and miss among held-out visits."""
    return metrics.threshold_curve(visit_status_logit(spark, base_dir), label="status")


def visit_pages_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages viewed explained by age, repeat visit and conversion, with the fit's quality on both sides of a 70/30 split."""
    features, label = ["age", "repeat_visitor", "status"], "web_pages_viewed"
    rows = visits(spark, base_dir).where("age is not null").select(*features, label)
    rows = materialize(rows.where(" and ".join(f"{c} is not null" for c in [*features, label])).withColumn("is_train", F.rand(SEED) < 0.7))
    model = regression.fit_linear(rows.where("is_train"), features, label)
    slopes, intercept = regression.coefficients(model)
    scored = model.transform(rows).select("is_train", F.col(label).alias("label"), "prediction")
    train, test = (metrics.regression_metrics(scored.where(F.col("is_train") == side)) for side in (True, False))
    both = train.select(F.col("n").alias("n_train"), F.col("r2").alias("r2_train")).join(
        F.broadcast(test.select(F.col("n").alias("n_test"), F.col("r2").alias("r2_test"), F.col("mse").alias("mse_test"))), F.lit(True))
    return both.select("n_train", "n_test", F.lit(intercept).alias("intercept"),
                       *(F.lit(s).alias(f"coef_{f}") for f, s in zip(features, slopes, strict=True)), "r2_train", "r2_test", "mse_test")


def fit_visit_forest(spark: SparkSession, base_dir: str) -> tuple[PipelineModel, DataFrame]:
    rows = with_side(_numeric_rows(spark, base_dir))
    model = classify.forest_pipeline([f"{c}_d" for c in NUMERIC], "status", seed=SEED).fit(
        rows.where(F.col("side") == "train"))
    return model, rows


def visit_status_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 50-tree forest (depth 5) on age, repeat visits and pages; scores held-out rows."""
    model, rows = fit_visit_forest(spark, base_dir)
    return classify.scored(model, rows.where(F.col("side") == "test"), "status")


def forest_model_reload(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the forest, load it back and score every row with both; counts identical outputs."""
    model, rows = fit_visit_forest(spark, base_dir)
    path = model_path or scratch_path(spark, "visit_forest")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    first = model.transform(rows.drop("side")).select(
        *rows.drop("side").columns, F.col("prediction").alias("p1"), F.col("probability").alias("prob1"))
    both = loaded.transform(first)
    same = ((F.col("p1") == F.col("prediction"))
            & (vector_to_array("prob1") == vector_to_array("probability")))
    return both.agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(same).alias("n_equal"))


def clustered_visits(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Visits with a known age and their ``cluster``; none without such visits."""
    rows = cluster.points(_numeric_rows(spark, base_dir), [f"{c}_d" for c in NUMERIC])
    if rows.isEmpty():
        return rows.withColumn("cluster", F.lit(None).cast("int"))
    model = cluster.fit_kmeans(rows, k, seed=SEED)
    return model.transform(rows).withColumn("cluster", F.col("prediction").cast("int"))


def visit_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three k-means clusters over (age, repeat visits, pages viewed), unscaled."""
    return clustered_visits(spark, base_dir).select(*NUMERIC, "cluster")


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per cluster of the three-cluster model."""
    return clustered_visits(spark, base_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_engine_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (search engine, cluster), to compare clusters with a known label."""
    return (clustered_visits(spark, base_dir).groupBy("search_engine", "cluster")
            .agg(F.count(F.lit(1)).alias("n")))


def visit_kmeans_elbow(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = tuple(range(2, 10))) -> DataFrame:
    """Within-cluster squared error for each k (the input is cached once for all fits)."""
    pts = cluster.points(_numeric_rows(spark, base_dir), [f"{c}_d" for c in NUMERIC])
    return spark.createDataFrame(cluster.elbow(pts, list(ks), seed=SEED), "k int, sse double")
