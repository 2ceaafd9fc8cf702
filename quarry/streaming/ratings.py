"""Streaming aggregates over the rating log.

* :func:`rating_stream_film_counts` - running count and mean stars per film.
* :func:`rating_stream_daily_windows` - ratings per film per UTC day of
  rating time, with rows more than seven days late diverted to a side table.

Exact repeats of a row share its load time. So micro-batches store their rows
by month of loading, and only the months a batch touches are de-duplicated
and counted anew. Rows count in whatever order their files are read, without
a watermark behind which they would be lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists, scratch_path
from quarry.streaming.source import run_to_end, stream_table

ROWS_SCHEMA = "user_id bigint, film_id bigint, stars int, rated_at timestamp, loaded_at timestamp, month string, batch bigint"
#: A rating loaded more than this long after it was made is too late.
LATE_AFTER = "7 days"
FILM_PARTS_SCHEMA = "film_id bigint, n_ratings bigint, n_valid bigint, stars bigint, month string"
DAILY_PARTS_SCHEMA = "day timestamp, film_id bigint, n bigint, month string"


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` over just the partitions it has rows for, so that a repeated write changes nothing."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def count_by_month(batch: DataFrame, epoch: int, work: str, count: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's rows below ``work/rows`` and renew ``work/counts`` for the load months it touches.

    ``count`` turns distinct rows with a ``month`` into that month's counts.
    """
    spark, rows = batch.sparkSession, f"{work}/rows"
    month = F.coalesce(F.date_format("loaded_at", "yyyy-MM"), F.lit("unknown"))
    _replace_partitions(batch.withColumn("month", month).withColumn("batch", F.lit(epoch)), rows, "month", "batch")
    if not path_exists(spark, rows):
        return
    stored = spark.read.schema(ROWS_SCHEMA).parquet(rows)
    touched = [r.month for r in stored.where(F.col("batch") == epoch).select("month").distinct().collect()]
    _replace_partitions(count(stored.where(F.col("month").isin(touched)).drop("batch").distinct()), f"{work}/counts", "month")


def film_counts(rows: DataFrame) -> DataFrame:
    valid = F.col("stars").between(1, 5)
    return rows.groupBy("month", "film_id").agg(
        F.count("*").alias("n_ratings"), F.count_if(valid).alias("n_valid"), F.sum(F.when(valid, F.col("stars"))).alias("stars"))


def rating_stream_film_counts(spark: SparkSession, base_dir: str, work_path: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the stream and return the per-film state after all input."""
    work = work_path or scratch_path(spark, "rating_stream_film_counts")
    source = stream_table(spark, base_dir, "film_ratings", max_files_per_trigger)
    run_to_end(source.writeStream.foreachBatch(lambda b, e: count_by_month(b, e, work, film_counts)), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], "film_id bigint, n_ratings bigint, n_valid bigint, mean_stars double")
    parts = spark.read.schema(FILM_PARTS_SCHEMA).parquet(f"{work}/counts")
    return parts.groupBy("film_id").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("n_valid").alias("n_valid"),
                                        F.try_divide(F.sum("stars"), F.sum("n_valid")).alias("mean_stars"))


def is_too_late(late_after: str = LATE_AFTER) -> F.Column:
    return F.coalesce(F.col("loaded_at") > F.col("rated_at") + F.expr(f"INTERVAL {late_after}"), F.lit(False))


def daily_counts(rows: DataFrame) -> DataFrame:
    day = F.timestamp_seconds(F.floor(F.unix_seconds("rated_at") / 86400) * 86400)  # UTC, whatever the session's time zone
    return rows.groupBy("month", day.alias("day"), "film_id").agg(F.count("*").alias("n"))


def rating_stream_daily_windows(spark: SparkSession, base_dir: str, work_path: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the daily-window stream and return all (day, film) counts.

    Late rows go to ``late/``. Days are appended to ``final/``, once, when
    ratings have been loaded that are too new for the day's own to be on time
    any more. Files read only after that still count in the result.
    """
    work = work_path or scratch_path(spark, "rating_stream_daily_windows")
    source = stream_table(spark, base_dir, "film_ratings", max_files_per_trigger)

    def take(batch: DataFrame, epoch: int) -> None:
        _replace_partitions(batch.where(is_too_late()).withColumn("batch", F.lit(epoch)), f"{work}/late", "batch")
        count_by_month(batch.where(~is_too_late()), epoch, work, daily_counts)

    run_to_end(source.writeStream.foreachBatch(take), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/counts"):
        return spark.createDataFrame([], "day timestamp, film_id bigint, n bigint")
    counts = spark.read.schema(DAILY_PARTS_SCHEMA).parquet(f"{work}/counts").groupBy("day", "film_id").agg(F.sum("n").alias("n"))
    newest = spark.read.schema(ROWS_SCHEMA).parquet(f"{work}/rows").agg(F.max("loaded_at")).first()[0]
    closed = counts.where(F.col("day") + F.expr(f"INTERVAL 1 day + INTERVAL {LATE_AFTER}") < F.lit(newest))
    if path_exists(spark, f"{work}/final"):
        closed = closed.join(spark.read.parquet(f"{work}/final").select("day").distinct(), "day", "left_anti")
    closed.write.mode("append").parquet(f"{work}/final")
    return counts


def late_rows(spark: SparkSession, work_path: str) -> DataFrame:
    path = f"{work_path}/late"
    return spark.read.parquet(path).drop("batch") if path_exists(spark, path) else None


FILM_COUNTS_SQL = r"""
SELECT film_id, count(*) AS n_ratings, count(*) FILTER (WHERE stars BETWEEN 1 AND 5) AS n_valid,
       avg(CASE WHEN stars BETWEEN 1 AND 5 THEN stars END) AS mean_stars
FROM (SELECT DISTINCT * FROM film_ratings) GROUP BY film_id
"""

DAILY_WINDOWS_SQL = r"""
SELECT time_bucket(INTERVAL 1 DAY, rated_at) AS day, film_id, count(*) AS n
FROM (SELECT DISTINCT * FROM film_ratings WHERE loaded_at <= rated_at + INTERVAL 7 DAY)
GROUP BY 1, 2
"""
