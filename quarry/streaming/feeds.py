"""Streaming ingestion with idempotent sinks.

* :func:`review_stream_dedup` - append each review once despite re-deliveries.
* :func:`cell_put_stream_apply` - merge cell writes into the keyed table.
* :func:`landed_file_ingest` - land text files as a line table by kind.

Every micro-batch is written so that replaying it after a restart changes
nothing: new keys are found by an anti-join against what is already stored,
or the batch is recorded in the target's own batch log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import keyed
from quarry.operators.keyed import CellStore
from quarry.session import path_exists, scratch_path
from quarry.streaming.source import run_to_end, stream_table


def append_new_keys(batch: DataFrame, target: str, key: str, time: str) -> None:
    """Append rows whose ``key`` is not yet in ``target``, one row per key.

    ``target`` is partitioned by the month of ``time``, which copies of a row
    share, so only the months between the batch's first and last are looked
    up. The anti-join makes a replayed micro-batch a no-op.
    """
    spark = batch.sparkSession
    month = F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))
    fresh = batch.dropDuplicates([key]).withColumn("stored_month", month)
    if path_exists(spark, target):
        first, last = fresh.agg(F.min("stored_month"), F.max("stored_month")).first()
        known = spark.read.schema(fresh.schema).parquet(target).where(F.col("stored_month").between(F.lit(first), F.lit(last)))
        fresh = fresh.join(known.select(key), key, "left_anti")
    fresh.write.mode("append").partitionBy("stored_month").parquet(target)


def review_stream_dedup(spark: SparkSession, base_dir: str, work_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the review feed; the output table holds every review id exactly once."""
    work = work_path or scratch_path(spark, "review_stream_dedup")
    source = stream_table(spark, base_dir, "film_reviews", max_files_per_trigger)
    target = f"{work}/reviews"
    run_to_end(source.writeStream.foreachBatch(lambda b, _e: append_new_keys(b, target, "review_id", "posted_at")),
               f"{work}/checkpoint")
    return spark.read.schema(source.schema).parquet(target).select(source.columns)


def cell_put_stream_apply(spark: SparkSession, base_dir: str, work_path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the stream of cell writes to the stored keyed table, batch by batch.

    Cells left out for conflicting values are stored in ``conflicts/``.
    """
    work = work_path or scratch_path(spark, "cell_put_stream_apply")
    store = CellStore(spark, f"{work}/table")
    source = stream_table(spark, base_dir, "cell_puts", max_files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(lambda b, e: store.upsert(f"epoch-{e}", b)),
               f"{work}/checkpoint")
    keyed.record_conflicts(store.conflicts(), f"{work}/conflicts")
    return store.current()


LANDED = "file_name string, line_no bigint, line string, kind string, batch bigint"
FILES = "file_name string, kind string, batch bigint"


def land_lines(batch: DataFrame, target: str, files: str, epoch: int) -> None:
    """Write the batch's lines not landed before, partitioned by kind and batch,
    then record their files.

    Only if the small table of files says that an earlier batch landed part of
    a file are its landed lines looked up and left out. Both writes
    replace only this batch's partitions (dynamic partition overwrite), so a
    replay after a stop rewrites them instead of adding a second copy.
    """
    spark = batch.sparkSession
    rows = batch.select("file_name", "line_no", "line",
                        F.substring_index(F.col("file_name"), "/", 1).alias("kind"))
    if path_exists(spark, files):
        done = spark.read.schema(FILES).parquet(files).where(F.col("batch") != epoch).select("file_name").distinct()
        begun = done.join(rows.select("file_name").distinct(), "file_name", "left_semi")
        if not begun.isEmpty():
            landed = spark.read.schema(LANDED).parquet(target).where(F.col("batch") != epoch).join(begun, "file_name", "left_semi")
            rows = rows.join(landed.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    (rows.withColumn("batch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind", "batch").parquet(target))
    # the done-files record is read back from what was just written (batch partitions only)
    landed_now = (spark.read.schema(LANDED).parquet(target).where(F.col("batch") == epoch)
                  .select("file_name", "kind", "batch").distinct())
    (landed_now.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(files))


def landed_file_ingest(spark: SparkSession, base_dir: str, work_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Land ``text_lines`` as a table partitioned by kind; rerunning adds nothing.

    ``<work>/files`` records every landed file and the batch that landed it.
    """
    work = work_path or scratch_path(spark, "landed_file_ingest")
    target, files = f"{work}/landed", f"{work}/files"
    source = stream_table(spark, base_dir, "text_lines", max_files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(lambda b, e: land_lines(b, target, files, e)),
               f"{work}/checkpoint")
    return spark.read.schema(LANDED).parquet(target).select("file_name", "line_no", "line", "kind")


def landed_files(spark: SparkSession, work_path: str) -> DataFrame:
    """The files recorded as landed, with the batch that landed each."""
    return spark.read.schema(FILES).parquet(f"{work_path}/files")


REVIEW_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM film_reviews"
LANDED_FILE_INGEST_SQL = ("SELECT file_name, line_no, line, split_part(file_name, '/', 1) AS kind "
                          "FROM text_lines")
