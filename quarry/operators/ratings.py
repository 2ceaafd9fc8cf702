"""Current ratings: each user's latest valid rating per film.

The merge rule is a max over ``(rated_at, stars)`` per ``(user_id, film_id)``,
which is associative, commutative and idempotent. That makes the result the
same whether rows arrive all at once or in any sequence of batches, and
lets Spark combine partially on the map side before the shuffle.

:class:`RatingStore` keeps the current table merge-on-read (a base plus one
delta per load, compacted periodically) and counts the rows merged of each
night, so a loader reads only nights that are new or have got late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.store import MergeOnReadTable
from quarry.session import materialize, path_exists

KEY = ["user_id", "film_id"]
CURRENT_SCHEMA = "user_id bigint, film_id bigint, stars int, rated_at timestamp"


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with stars between 1 and 5."""
    return ratings.where(F.col("stars").between(1, 5))


def merge_current(rows: DataFrame) -> DataFrame:
    """One row per pair: the latest ``rated_at``, and the larger stars among equal times.

    ``(rated_at, stars)`` is packed into one long (microseconds * 8 + stars,
    stars being 1-5) so the maximum is a fixed-width hash aggregate with
    map-side combining; a struct maximum would fall back to sort-based
    aggregation over the whole log.
    """
    packed = F.unix_micros(F.col("rated_at")) * F.lit(8) + F.col("stars").cast("bigint")
    latest = rows.groupBy(*KEY).agg(F.max(packed).alias("p"))
    stars = F.pmod(F.col("p"), F.lit(8))
    return latest.select(*KEY, stars.cast("int").alias("stars"),
                         F.timestamp_micros(F.floor((F.col("p") - stars) / F.lit(8)).cast("bigint")).alias("rated_at"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current ratings of a whole rating log, in one aggregation."""
    return merge_current(valid_ratings(ratings).select(*KEY, "stars", "rated_at"))


class RatingStore:
    """A keyed current-ratings table under ``path`` that knows how many rows of each night it holds."""

    NIGHTS = "night string, n bigint"

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        self.spark = spark
        self.nights_path = f"{path.rstrip('/')}/_nights"
        self.table = MergeOnReadTable(spark, path, CURRENT_SCHEMA, merge_current, compact_every)

    def current(self) -> DataFrame:
        return self.table.current()

    def merged_nights(self) -> DataFrame:
        """``(night, n)``: nights merged so far, with the rows they had then."""
        if not path_exists(self.spark, self.nights_path):
            return self.spark.createDataFrame([], self.NIGHTS)
        return self.spark.read.schema(self.NIGHTS).parquet(self.nights_path)

    def load(self, log: DataFrame) -> DataFrame:
        """Merge the nights of ``log`` that are new or have got more rows, and return the current table.

        They are read in one pass. A night is recorded after its rows are
        stored, so a stopped run takes it up again, which changes nothing.
        """
        night = F.coalesce(F.date_format("loaded_at", "yyyy-MM-dd"), F.lit("unknown"))
        counts = log.groupBy(night.alias("night")).agg(F.count("*").alias("n"))
        waiting = materialize(counts.join(self.merged_nights(), ["night", "n"], "left_anti"))
        nights = [r.night for r in waiting.select("night").collect()]
        if nights:
            dated = [n for n in nights if n != "unknown"]
            if len(dated) == len(nights):  # a plain range reaches the scan, which then skips older nights
                log = log.where((F.col("loaded_at") >= F.to_timestamp(F.lit(min(dated))))
                                & (F.col("loaded_at") < F.to_timestamp(F.date_add(F.to_date(F.lit(max(dated))), 1))))
            rows = valid_ratings(log).where(night.isin(nights)).select(*KEY, "stars", "rated_at")
            self.table.apply(f"{min(nights)} to {max(nights)}", rows)
            waiting.coalesce(1).write.mode("append").parquet(self.nights_path)
        return self.current()
