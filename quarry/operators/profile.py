"""Table profiling: schema listing with null counts, typed summary statistics,
correlation, grouped statistics and distinct values.

Each profile is a single aggregation pass whose one-row result is turned
into rows with ``inline`` on the JVM side; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def schema_profile(df: DataFrame) -> DataFrame:
    """``(position, column, data_type, n_rows, n_null)`` per column, in table order."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("n_rows").alias("n_rows"), F.col(f"n{i}").alias("n_null"))
            for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def describe_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column, n, mean, stddev, min, max)`` per numeric column, all typed doubles.

    Unlike ``DataFrame.describe`` the values are numbers, not strings; the
    standard deviation is the sample one and is null below two values.
    """
    cols = columns if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"a{i}").alias("mean"),
                     F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null (not an error)
    when fewer than two rows or either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(x, y, n, r)`` for each pair, in one pass."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        cx, cy = F.col(x), F.col(y)
        aggs += [F.count_if(cx.isNotNull() & cy.isNotNull()).alias(f"n{i}"), pearson(cx, cy).alias(f"r{i}")]
    rows = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
            for i, (x, y) in enumerate(pairs)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def group_stats(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Per group: ``n`` and mean (double), sum (bigint), max and min of each measure.

    ``measures`` maps a column to the suffix used in output names.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for col, name in measures.items():
        c = F.col(col)
        aggs += [F.avg(c).alias(f"avg_{name}"), F.sum(c).cast("bigint").alias(f"sum_{name}"),
                 F.max(c).alias(f"max_{name}"), F.min(c).alias(f"min_{name}")]
    return df.groupBy(*keys).agg(*aggs)


def distinct_with_total(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (null is one value) with ``n_distinct`` on every row.

    The total is a scalar subquery: Spark computes the one-row count first
    and substitutes it as a value, so no join is planned.
    """
    values = df.select(column).distinct()
    total = values.agg(F.count(F.lit(1))).scalar()
    return values.select(column, total.alias("n_distinct"))
