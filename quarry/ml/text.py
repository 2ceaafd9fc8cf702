"""Text classifiers: logistic regression on term counts (vocabulary learned on
training rows only), and multinomial naive Bayes kept as a table."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize


def vocabulary_size(rows: DataFrame, tokens: str) -> int:
    """Number of different terms in ``rows``, which is what a model's vocabulary has to hold."""
    return max(rows.select(F.explode(tokens).alias("term")).distinct().count(), 1)


def count_logit_pipeline(vocabulary: int, tokens: str, extra: list[str], label: str, reg: float = 0.001,
                         max_iter: int = 100) -> Pipeline:
    """Term counts plus ``extra`` numeric columns into logistic regression (threshold 0.5)."""
    cv = CountVectorizer(inputCol=tokens, outputCol="tf", vocabSize=vocabulary, minDF=1.0)
    asm = VectorAssembler(inputCols=["tf", *extra], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, maxIter=max_iter,
                            threshold=0.5)
    return Pipeline(stages=[cv, asm, lr])


class NaiveBayes:
    """Multinomial naive Bayes kept as a table with the weights of every term, so that no machine holds the vocabulary.

    ``terms(term, weights)`` has a logarithm per label, ``priors`` those of
    the labels' shares of the rows.
    """

    TERMS = "term string, weights array<double>"

    def __init__(self, terms: DataFrame, labels: list[float], priors: list[float]):
        self.terms, self.labels, self.priors = terms, labels, priors

    @classmethod
    def fit(cls, rows: DataFrame, words: str, label: str, smoothing: float = 1.0) -> NaiveBayes:
        """Learns from ``rows`` with an array of ``words`` and a ``label`` each. Only sums per label reach the driver."""
        sizes = {r[0]: r[1] for r in rows.groupBy(F.col(label).cast("double")).count().orderBy(F.col(label)).collect()}
        labels = list(sizes)
        counts = rows.select(F.col(label).cast("double").alias("label"), F.explode(words).alias("term")).groupBy("term").agg(
            F.array(*(F.count_if(F.col("label") == value) for value in labels)).alias("n"))
        counts = materialize(counts)
        totals = counts.agg(F.count("*"), *(F.sum(F.col("n")[i]) for i in range(len(labels)))).first()
        norms = [math.log((total or 0) + smoothing * totals[0]) if totals[0] else 0.0 for total in totals[1:]]
        weights = F.array(*(F.log(F.col("n")[i] + smoothing) - norm for i, norm in enumerate(norms)))
        everything = math.log(sum(sizes.values()) + smoothing * len(labels)) if labels else 0.0
        return cls(counts.select("term", weights.alias("weights")), labels, [math.log(n + smoothing) - everything for n in sizes.values()])

    def predict(self, rows: DataFrame, key: str, words: str) -> DataFrame:
        """``(key, prediction)`` for every different ``key``. Terms never learned say nothing; equal scores go to the smaller label.

        ``key`` tells the rows apart. Each row meets a term once, however often it holds it.
        """
        rows = rows.select(key, words)
        terms = rows.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg(F.count("*").alias("n"))
        sums = [F.sum(F.col("n") * F.col("weights")[i]).alias(f"s{i}") for i in range(len(self.labels))]
        scores = terms.join(self.terms, "term").groupBy(key).agg(*sums) if sums else terms.select(key).distinct()
        totals = [F.struct((F.coalesce(f"s{i}", F.lit(0.0)) + prior).alias("score"), F.lit(-label).alias("less"))
                  for i, (label, prior) in enumerate(zip(self.labels, self.priors, strict=True))]
        best = -F.array_max(F.array(*totals)).getField("less") if totals else F.lit(None).cast("double")
        return rows.select(key).distinct().join(scores, key, "left").select(key, best.alias("prediction"))

    def save(self, path: str) -> None:
        """Write the model to the new folder ``path``."""
        self.terms.write.parquet(f"{path}/terms")
        priors = list(zip(self.labels, self.priors, strict=True))
        self.terms.sparkSession.createDataFrame(priors, "label double, prior double").coalesce(1).write.parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        labels = spark.read.schema("label double, prior double").parquet(f"{path}/labels").orderBy("label").collect()
        return cls(spark.read.schema(cls.TERMS).parquet(f"{path}/terms"), [r.label for r in labels], [r.prior for r in labels])
