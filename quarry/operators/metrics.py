"""Evaluation metrics over any table of labels and predictions.

Every metric is one aggregation pass (the multi-class one aggregates the
confusion counts first, which are at most classes squared rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(n, mse, r2)``; r2 is null when the labels have no spread."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    scored = df.where(y.isNotNull() & p.isNotNull())
    err = y - p
    agg = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                     F.sum(err * err).alias("sse"), (F.var_pop(y) * F.count(y)).alias("sst"))
    return agg.select("n", "mse", (F.lit(1.0) - F.try_divide(F.col("sse"), F.nullif(F.col("sst"), F.lit(0.0)))).alias("r2"))


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(n, rmse)`` over rows with both values present."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = y - p
    return (df.where(y.isNotNull() & p.isNotNull())
            .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     positive: float = 1.0) -> DataFrame:
    """``(tp, tn, fp, fn)`` with ``positive`` as the positive class, in one pass."""
    y = F.col(label).cast("double") == F.lit(positive)
    p = F.col(prediction).cast("double") == F.lit(positive)
    return df.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & ~p).alias("tn"),
                  F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """``(recall, precision, accuracy)`` from confusion counts; a zero denominator gives null."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    return counts.select(F.try_divide(tp, tp + fn).alias("recall"),
                         F.try_divide(tp, tp + fp).alias("precision"),
                         F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"))


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(accuracy, weighted_precision)``; a class never predicted has precision 0.

    Weighted precision = sum over label classes c of share(c) * precision(c).
    """
    pairs = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    per_class_label = pairs.groupBy(F.col("y").alias("cls")).agg(F.sum("c").alias("n_label"))
    per_class_pred = pairs.groupBy(F.col("p").alias("cls")).agg(F.sum("c").alias("n_pred"))
    per_class_hit = pairs.where(F.col("y") == F.col("p")).select(F.col("y").alias("cls"), F.col("c").alias("n_hit"))
    classes = (per_class_label.join(per_class_pred, "cls", "left").join(per_class_hit, "cls", "left"))
    precision = F.coalesce(F.try_divide(F.col("n_hit").cast("double"), F.col("n_pred").cast("double")), F.lit(0.0))
    return classes.agg(
        (F.sum(F.coalesce(F.col("n_hit"), F.lit(0))) / F.sum("n_label")).alias("accuracy"),
        (F.sum(F.col("n_label") * precision) / F.sum("n_label")).alias("weighted_precision"))


def threshold_curve(scored: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """What predicting 1 from each threshold on would catch and miss, highest threshold first.

    One row per different probability: ``(threshold, tp, fp, tn, fn, precision,
    recall, auc)``. ``auc`` is the share of all pairs of a positive and a
    negative row that the probability puts in order, equal ones counting half;
    null without both classes, as ``recall`` is without positives. Running
    sums are kept per range of probabilities, so no task sees all of them.
    """
    y = F.col(label).cast("double") == 1.0
    per_value = scored.where(y.isNotNull()).groupBy(F.col(probability).alias("threshold")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    ranged = materialize(per_value.repartitionByRange(F.desc("threshold")).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranged.groupBy("_part").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    before = sizes.select("_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_pos", "_neg")))
    inside = Window.partitionBy("_part").orderBy(F.desc("threshold"))
    curve = ranged.join(F.broadcast(before), "_part").select(
        "threshold", "pos", "neg", (F.sum("pos").over(inside) + F.col("_pos")).alias("tp"), (F.sum("neg").over(inside) + F.col("_neg")).alias("fp"))
    tp, fp, pos, neg = (F.col(c) for c in ("tp", "fp", "pos", "neg"))
    totals = curve.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum(neg * (tp - pos / 2)).alias("ordered"))
    p, n = F.col("p"), F.col("n")
    return curve.join(F.broadcast(totals), F.lit(True)).select(
        "threshold", "tp", "fp", (n - fp).alias("tn"), (p - tp).alias("fn"), (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, p).alias("recall"), F.try_divide("ordered", p * n).alias("auc")).orderBy(F.desc("threshold"))
