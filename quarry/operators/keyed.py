"""A wide-column keyed table kept as a log of versioned cell writes.

A cell is ``(row_key, family, qualifier)``; its current value is the write
with the highest version. Two different values at the top version are a
conflict: the cell is left out of the current table and reported.

Resolution is two aggregations with map-side combining - per (cell,
version), then per cell - so a row key receiving a third of all writes is
pre-aggregated before any shuffle rather than landing whole in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.store import MergeOnReadTable

log = logging.getLogger(__name__)

CELL = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"
#: Resolved state: the top version of each cell with the smallest and largest value written at it.
STATE_SCHEMA = "row_key string, family string, qualifier string, version bigint, lo string, hi string"


def resolve(writes: DataFrame) -> DataFrame:
    """Per cell: top version and the least/greatest value written at it (null writes ignored).

    Accepts raw writes ``(..., value, version)`` or resolved state ``(..., version, lo, hi)``.
    """
    if "value" in writes.columns:
        writes = (writes.where(F.col("value").isNotNull())
                  .select(*CELL, "version", F.col("value").alias("lo"), F.col("value").alias("hi")))
    per_version = writes.groupBy(*CELL, "version").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    top = F.max(F.struct("version", "lo", "hi")).alias("t")
    return per_version.groupBy(*CELL).agg(top).select(*CELL, "t.version", "t.lo", "t.hi")


def current_cells(state: DataFrame) -> DataFrame:
    """Cells whose top version carries exactly one value."""
    return (state.where(F.col("lo") == F.col("hi"))
            .select(*CELL, F.col("lo").alias("value"), "version"))


def conflicts(state: DataFrame) -> DataFrame:
    """Cells with two or more different values at their top version."""
    return state.where(F.col("lo") != F.col("hi")).select(*CELL, "version")


def record_conflicts(found: DataFrame, path: str) -> None:
    """Store conflicting cells in the folder ``path`` (replaced each time) and log how many there are."""
    found.write.mode("overwrite").parquet(path)
    log.info("%d cells with conflicting values are in %s", found.sparkSession.read.schema(found.schema).parquet(path).count(), path)


def scan(writes: DataFrame) -> DataFrame:
    """Current value of every non-conflicting cell, in row-key (text) order."""
    return current_cells(resolve(writes)).orderBy(*CELL)


def get(writes: DataFrame, keys: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Current cells of the chosen ``family:qualifier`` columns for a table of row keys.

    Column filters are applied to the writes first so they reach the scan;
    keys are a semi-join, so the key table may be of any size.
    """
    if columns:
        wanted = None
        for fq in columns:
            family, qualifier = fq.split(":", 1)
            cond = (F.col("family") == family) & (F.col("qualifier") == qualifier)
            wanted = cond if wanted is None else (wanted | cond)
        writes = writes.where(wanted)
    if keys is not None:
        writes = writes.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return current_cells(resolve(writes))


class CellStore:
    """The keyed table kept merge-on-read: each batch of writes appends its own
    resolved cells, reads resolve the base with the deltas, and deltas are
    compacted into a new base every ``compact_every`` batches."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self.table = MergeOnReadTable(spark, path, STATE_SCHEMA, resolve, compact_every)

    def state(self) -> DataFrame:
        return self.table.current()

    def current(self) -> DataFrame:
        return current_cells(self.state())

    def conflicts(self) -> DataFrame:
        return conflicts(self.state())

    def upsert(self, batch_id: str, writes: DataFrame) -> None:
        """Merge a batch: touched cells take their highest version over old and new
        writes; untouched cells stay. Merging the same writes again changes nothing."""
        self.table.apply(batch_id, writes)


def cells_from_rows(rows: DataFrame, key: str, family: str, qualifiers: list[str], version: int) -> DataFrame:
    """Unpivot rows into cells of one family; null values are not written."""
    cells = (rows.select(F.col(key).cast("string").alias("row_key"),
                         *[F.col(q).cast("string").alias(q) for q in qualifiers])
             .unpivot("row_key", qualifiers, "qualifier", "value"))
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value", F.lit(version).cast("bigint").alias("version"))
