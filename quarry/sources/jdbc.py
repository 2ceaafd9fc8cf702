"""Relational databases over JDBC: parallel import into files, and export with
declared column types.

Credentials and URLs come from the caller; nothing here names a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def import_table(spark: SparkSession, url: str, table: str, dest: str, column: str | None = None,
                 lower: int | None = None, upper: int | None = None, partitions: int = 1,
                 properties: dict[str, str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Copy ``table`` into ``dest`` as distributed files and return what was written.

    With ``column``/``lower``/``upper`` the read is split into ``partitions``
    range queries that run in parallel (one connection each); without them
    a single task reads the table.
    """
    props = dict(properties or {})
    if column is not None:
        if lower is None or upper is None:
            bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                                     properties=props).collect()[0]
            lower, upper = bounds[0], bounds[1]
        df = spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper),
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    df.write.mode("errorifexists").format(fmt).save(dest)
    return spark.read.format(fmt).load(dest)


def export_table(df: DataFrame, url: str, table: str, column_types: str | None = None,
                 properties: dict[str, str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Create ``table`` with declared column types (``"name VARCHAR(30), ..."``), fill it
    from ``df`` and read it back."""
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
    return df.sparkSession.read.jdbc(url, table, properties=dict(properties or {}))
