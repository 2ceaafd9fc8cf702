"""Users across the logs: how many are active, and erasing those who must be forgotten."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, path_exists, read_table, scratch_path

#: Days over which active users are counted, and the columns they go to.
SPANS = {"n_users": 1, "n_users_7d": 7, "n_users_30d": 30}
#: Users without a rating for this many days are forgotten by default.
FORGOTTEN_DAYS = 90


def active_users(visits: DataFrame) -> DataFrame:
    """Different users per day and over the spans ending with it, for ``visits(user_id, day)``.

    A user counts for a span from an active day until the span is over or the
    user's next active day takes over, so exact counts are running sums of
    users who join and leave, without comparing days with each other.
    """
    own = Window.partitionBy("user_id").orderBy("day")
    days = visits.where("user_id is not null and day is not null").distinct().select(
        "day", F.lead("day").over(own).alias("following"), F.when(F.lag("day").over(own).isNull(), 1).otherwise(0).alias("new"))

    def change(day: Column, column: str | None, by: int, new: Column) -> Column:
        return F.struct(day.alias("day"), *(F.lit(by if c == column else 0).alias(c) for c in SPANS), new.alias("n_new"))

    joins = [change(F.col("day"), c, 1, F.col("new") if c == "n_users" else F.lit(0)) for c in SPANS]
    leaves = [change(F.least(F.date_add("day", n), "following"), c, -1, F.lit(0)) for c, n in SPANS.items()]
    changes = days.select(F.explode(F.array(*joins, *leaves)).alias("c")).select("c.*")
    per_day = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in [*SPANS, "n_new"]), F.max(F.col("n_users") > 0).alias("active"))
    so_far = Window.orderBy("day")  # one row per day
    counted = per_day.select("day", *(F.sum(c).over(so_far).alias(c) for c in SPANS), "n_new", "active")
    return counted.where("active").drop("active")


def rating_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who rated anything, per day and over the last 7 and 30 days, with those seen for the first time."""
    rated = read_table(spark, base_dir, "film_ratings")
    return active_users(rated.select("user_id", F.to_date("rated_at").alias("day"))).orderBy("day")


def inactive_users(ratings: DataFrame, days: int = FORGOTTEN_DAYS) -> DataFrame:
    """``(user_id)`` of users whose latest rating is more than ``days`` older than the latest of all."""
    latest = ratings.groupBy("user_id").agg(F.max("rated_at").alias("latest"))
    return latest.where(F.col("latest") < ratings.agg(F.max("rated_at")).scalar() - F.expr(f"INTERVAL {days} DAYS")).select("user_id")


def first_number(line: str) -> Column:
    """The first field of lines divided by spaces and tabs, if it is a whole number."""
    return F.regexp_extract(line, r"^[ \t]*(-?[0-9]+)(?=[ \t]|\z)", 1).try_cast("bigint")


ERASED = "table_name string, folder string, n_rows bigint, n_removed bigint, n_users bigint"


def erase_users(table: DataFrame, user: Column, forgotten: DataFrame, path: str) -> tuple[int, int, int]:
    """Write ``table`` to the new folder ``path`` without the rows of ``forgotten(user_id)``.

    Returns the rows it had, those removed, and the number of users they
    belonged to. Fails if any row of these users is left in what was written.
    """
    gone = forgotten.select(F.col("user_id").alias("_user")).where("_user is not null").distinct()
    named = table.withColumn("_user", user)
    named.join(gone, "_user", "left_anti").select(table.columns).write.parquet(path)
    removed = named.join(gone, "_user", "left_semi").agg(F.count("*").alias("n"), F.count_distinct("_user").alias("users")).first()
    kept = table.sparkSession.read.schema(table.schema).parquet(path)
    if not kept.withColumn("_user", user).join(gone, "_user", "left_semi").isEmpty():
        raise RuntimeError(f"{path} still holds rows of users who must be forgotten")
    return table.count(), removed.n, removed.users


def user_data_erasure(spark: SparkSession, base_dir: str, forgotten: DataFrame | None = None, out_path: str | None = None) -> DataFrame:
    """Erase users from ratings, reviews and raw view lines, and report per table what was removed.

    ``forgotten(user_id)`` is by default everyone without a rating in the last
    90 days of the log. Each table is written to a folder of its own and listed
    in ``<out_path>/_tables`` once it is complete and checked. A rerun after a
    stop goes on with the tables not listed yet.
    """
    out = (out_path or scratch_path(spark, "user_erasure")).rstrip("/")
    listed = f"{out}/_tables"
    users = materialize(inactive_users(read_table(spark, base_dir, "film_ratings")) if forgotten is None else forgotten.select("user_id"))
    done = {r.table_name for r in spark.read.schema(ERASED).parquet(listed).collect()} if path_exists(spark, listed) else set()
    user_of = {"film_ratings": F.col("user_id"), "film_reviews": F.col("user_id"), "view_lines": first_number("line")}
    for name, user in user_of.items():
        if name not in done:
            folder = f"{out}/{name}-{uuid.uuid4().hex}"
            counts = erase_users(read_table(spark, base_dir, name), user, users, folder)
            spark.createDataFrame([(name, folder, *counts)], ERASED).coalesce(1).write.mode("append").parquet(listed)
    return spark.read.schema(ERASED).parquet(listed).select("table_name", "n_rows", "n_removed", "n_users")


RATING_ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(rated_at AS DATE) AS day FROM film_ratings),
f AS (SELECT user_id, min(day) AS day FROM d GROUP BY user_id)
SELECT a.day, count(DISTINCT d.user_id) FILTER (d.day = a.day) AS n_users,
       count(DISTINCT d.user_id) FILTER (d.day > a.day - 7) AS n_users_7d, count(DISTINCT d.user_id) AS n_users_30d,
       (SELECT count(*) FROM f WHERE f.day = a.day) AS n_new
FROM (SELECT DISTINCT day FROM d) a JOIN d ON d.day BETWEEN a.day - 29 AND a.day GROUP BY a.day ORDER BY a.day
"""

USER_DATA_ERASURE_SQL = r"""
WITH u AS (SELECT user_id FROM film_ratings GROUP BY user_id
           HAVING max(rated_at) < (SELECT max(rated_at) FROM film_ratings) - INTERVAL 90 DAY),
t AS (SELECT 'film_ratings' AS table_name, user_id FROM film_ratings
      UNION ALL SELECT 'film_reviews', user_id FROM film_reviews
      UNION ALL SELECT 'view_lines', TRY_CAST(nullif(regexp_extract(line, '^[ \t]*(-?[0-9]+)([ \t]|$)', 1), '') AS BIGINT) FROM view_lines)
SELECT table_name, count(*) AS n_rows, count(u.user_id) AS n_removed, count(DISTINCT u.user_id) AS n_users
FROM t LEFT JOIN u USING (user_id) GROUP BY table_name
"""
