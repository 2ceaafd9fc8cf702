"""Categorical encodings computed as DataFrames.

``frequency_index`` gives the same indexes as ``StringIndexer`` with
``frequencyDesc`` ordering (ties by value), but as a table that can be
joined, stored and inverted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 0, as the bigint ``name``.

    Rows are dealt out by range, numbered within each range, and moved up by
    the sizes of the ranges before it, so no task sees them all.
    """
    ranged = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_at", 33))
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(starts, "_part").select(*rows.columns, place.alias(name))


def frequency_index(df: DataFrame, column: str, index: str = "index", count: str = "n",
                    index_type: str = "double") -> DataFrame:
    """``(column, n, index)``: 0 for the most frequent value, ties by value ascending. Nulls are not indexed."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count)))
    return numbered(counts, [F.desc(count), F.asc(column)], index).withColumn(index, F.col(index).cast(index_type))


def one_hot(index: Column, n_categories: Column, drop_last: bool = True) -> Column:
    """Array of doubles with a 1.0 in slot ``index``; ``drop_last`` leaves k - 1 slots,
    the last category being all zeros."""
    size = n_categories - 1 if drop_last else n_categories
    zeros = F.array_repeat(F.lit(0.0), F.greatest(size, F.lit(0)).cast("int"))
    return F.transform(zeros, lambda x, i: F.when(i == index.cast("int"), F.lit(1.0)).otherwise(x))
