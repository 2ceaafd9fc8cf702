"""Every version of a wide-column table's cells, stored so that one row key is found without reading the rest.

Each batch of writes is sorted by row key over its files, and a small table
lists the first and last key of every file. A lookup opens only the files
whose range holds the key; Bloom filters in them skip the parts without it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.keyed import CELL, CELL_SCHEMA
from quarry.session import path_exists

log = logging.getLogger(__name__)


def cell_periods(writes: DataFrame) -> DataFrame:
    """``(row_key, family, qualifier, value, valid_from, valid_to)``: what each cell held, and between which versions.

    A value holds until the next version with another value, or for ever
    (null). A version with several values ends the period before it and starts
    none. Null writes are ignored and repeated ones change nothing.
    """
    held = writes.where("value is not null").groupBy(*CELL, "version").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    held = held.select(*CELL, "version", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("value"))
    along = Window.partitionBy(*CELL).orderBy("version")
    unchanged = F.col("value").eqNullSafe(F.lag("value").over(along)) & (F.row_number().over(along) > 1)
    changes = held.withColumn("unchanged", unchanged).where("not unchanged")
    return changes.withColumn("valid_to", F.lead("version").over(along)).where("value is not null").select(
        *CELL, "value", F.col("version").alias("valid_from"), "valid_to")


class CellHistory:
    """All writes ever made to the cells of a table, in batches of files sorted by row key below ``path``."""

    FILES = "folder string, file string, first_key string, last_key string, n bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def files(self) -> DataFrame:
        """Every stored file with its first and last row key and number of writes."""
        if not path_exists(self.spark, f"{self.path}/_files"):
            return self.spark.createDataFrame([], self.FILES)
        return self.spark.read.schema(self.FILES).parquet(f"{self.path}/_files")

    def append(self, writes: DataFrame, n_files: int | None = None) -> None:
        """Store a batch of ``writes(row_key, family, qualifier, value, version)``, in ``n_files`` files if given.

        Files are listed once all are complete, so a stopped batch leaves
        nothing behind that a lookup would read. Storing a batch again changes
        no lookup. A key with very many writes is spread over several files.
        """
        order = [*CELL, "version"]
        rows = writes.where("value is not null").select(*CELL, "value", "version").distinct()
        ranged = rows.repartitionByRange(n_files, *order) if n_files else rows.repartitionByRange(*order)
        folder = f"batch-{uuid.uuid4().hex}"
        ranged.sortWithinPartitions(*order).write.option("parquet.bloom.filter.enabled#row_key", "true").parquet(f"{self.path}/{folder}")
        stored = self.spark.read.schema(CELL_SCHEMA).parquet(f"{self.path}/{folder}")
        listed = stored.groupBy(F.lit(folder).alias("folder"), F.col("_metadata.file_name").alias("file")).agg(
            F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count("*").alias("n"))
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/_files")

    def files_of(self, row_key: str) -> list[str]:
        """Paths of the files that may hold ``row_key``."""
        found = self.files().where(F.lit(row_key).between(F.col("first_key"), F.col("last_key"))).select("folder", "file")
        return sorted(f"{self.path}/{f.folder}/{f.file}" for f in found.collect())

    def writes_of(self, row_key: str) -> DataFrame:
        """All writes to the cells of one row key."""
        paths = self.files_of(row_key)
        log.info("row key %r: read %d of %d files", row_key, len(paths), self.files().count())
        if not paths:
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return self.spark.read.schema(CELL_SCHEMA).parquet(*paths).where(F.col("row_key") == row_key)

    def periods_of(self, row_key: str) -> DataFrame:
        """What the cells of one row key have held (see :func:`cell_periods`)."""
        return cell_periods(self.writes_of(row_key))
