"""Least-squares linear regression over several numeric features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame


def fit_linear(df: DataFrame, features: list[str], label: str) -> PipelineModel:
    """Ordinary least squares (no regularisation, with intercept), solved by the normal equations."""
    asm = VectorAssembler(inputCols=features, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, fitIntercept=True,
                          solver="normal")
    return Pipeline(stages=[asm, lr]).fit(df)


def coefficients(model: PipelineModel) -> tuple[list[float], float]:
    lr = model.stages[-1]
    return [float(c) for c in lr.coefficients], float(lr.intercept)
