"""Classifiers for labelled visits: logistic regression on an assembled
feature vector and a random-forest pipeline, with scoring and coefficient
reporting."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def logit_pipeline(indexes: list[str], numeric: list[str], label: str) -> Pipeline:
    """Logistic regression on one-hot coded index columns, then numeric ones: no regularisation, intercept, threshold 0.5."""
    slots = [f"{c}_slots" for c in indexes]
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, fitIntercept=True,
                            threshold=0.5, maxIter=100)
    return Pipeline(stages=[OneHotEncoder(inputCols=indexes, outputCols=slots),
                            VectorAssembler(inputCols=[*slots, *numeric], outputCol="features"), lr])


def forest_pipeline(numeric: list[str], label: str, trees: int = 50, depth: int = 5, seed: int = 42) -> Pipeline:
    asm = VectorAssembler(inputCols=numeric, outputCol="features")
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                seed=seed)
    return Pipeline(stages=[asm, rf])


def scored(model, rows: DataFrame, label: str) -> DataFrame:
    """``(label, prediction, probability of class 1)``."""
    out = model.transform(rows)
    return out.select(F.col(label), F.col("prediction"),
                      vector_to_array(F.col("probability"))[1].alias("probability"))


def report_coefficients(model, report: dict | None) -> None:
    """Log (and store in ``report``) the intercept and coefficients of a fitted
    logistic regression or of a pipeline ending in one."""
    lr = model.stages[-1] if isinstance(model, PipelineModel) else model
    log.info("logistic regression: intercept=%s coefficients=%s", lr.intercept, lr.coefficients)
    if report is not None:
        report["intercept"] = float(lr.intercept)
        report["coefficients"] = [float(c) for c in lr.coefficients]
