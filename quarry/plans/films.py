"""Film catalogue and rating log: current ratings, summaries, top lists and
catalogue lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import warehouse
from quarry.operators.encode import frequency_index, numbered
from quarry.operators.ratings import RatingStore, current_ratings
from quarry.operators.together import shared_owners
from quarry.session import materialize, read_table, scratch_path

log = logging.getLogger(__name__)

#: Relative standard deviation of the distinct-user sketch (HyperLogLog++).
RATERS_RSD = 0.01


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_ratings")


def films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "films")


def current_ratings_build(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """The current ratings table, maintained as a keyed store that merges what each night has added."""
    return RatingStore(spark, store_path or scratch_path(spark, "current_ratings")).load(ratings(spark, base_dir))


def film_warehouse_publish(spark: SparkSession, base_dir: str, database: str = "filmdb", listed: list[str] | None = None) -> DataFrame:
    """Publish the film tables in ``database`` and list the tables of the databases ``listed``, by default of that one."""
    warehouse.ensure_database(spark, database)
    for name in ("films", "film_ratings", "film_reviews"):
        warehouse.replace_table(read_table(spark, base_dir, name), f"{database}.{name}")
    log.info("databases: %s", ", ".join(d.name for d in spark.catalog.listDatabases()))
    return warehouse.list_tables(spark, [database] if listed is None else listed)


def film_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated film: title, number of current ratings, mean stars and a 1-5 histogram."""
    cur = current_ratings(ratings(spark, base_dir))
    stars = F.col("stars")
    per_film = cur.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(stars).alias("mean_stars"),
        *[F.count_if(stars == s).alias(f"n{s}") for s in range(1, 6)])
    titles = films(spark, base_dir).select("film_id", "title")
    return per_film.join(titles, "film_id", "left").select(
        "film_id", "title", "n_ratings", "mean_stars", "n1", "n2", "n3", "n4", "n5")


def film_rating_histogram_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stars by release year; films without a year, or not in the catalogue, form the null year."""
    stars = F.col("stars")
    per_film = current_ratings(ratings(spark, base_dir)).groupBy("film_id").agg(
        F.count("*").alias("n"), F.sum(stars).alias("total"), *(F.count_if(stars == s).alias(f"n{s}") for s in range(1, 6)))
    years = films(spark, base_dir).select("film_id", "release_year")
    return per_film.join(years, "film_id", "left").groupBy("release_year").agg(
        F.count("*").alias("n_films"), F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_stars"),
        *(F.sum(f"n{s}").alias(f"n{s}") for s in range(1, 6)))


def film_raters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct raters per film from mergeable HyperLogLog++ sketches.

    Sketches merge map-side, so even the film holding most rows costs one
    small sketch per partition; the estimate does not depend on row order.
    """
    return (ratings(spark, base_dir).groupBy("film_id")
            .agg(F.approx_count_distinct("user_id", RATERS_RSD).alias("approx_users")))


def film_title_sort(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` films by title (code-point order), ties by film id."""
    top = films(spark, base_dir).select("film_id", "title").orderBy("title", "film_id").limit(k)
    position = F.row_number().over(Window.orderBy("title", "film_id")).cast("int")
    return top.select(position.alias("position"), "film_id", "title")


def most_rated_films(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films with most rating rows (ties by film id), with titles."""
    counts = ratings(spark, base_dir).groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "film_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "film_id")).cast("int")
    titles = films(spark, base_dir).select("film_id", "title")
    return top.join(titles, "film_id", "left").select(rank.alias("rank"), "film_id", "title", "n")


def film_title_contains(spark: SparkSession, base_dir: str, text: str = "Night") -> DataFrame:
    """Films whose title contains ``text`` (case-sensitive)."""
    return films(spark, base_dir).where(F.col("title").contains(text)).select("film_id", "title")


def most_active_user(log: DataFrame) -> DataFrame:
    """One-row frame: the user with most rating rows (ties: smallest id)."""
    return (log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "user_id").limit(1).select("user_id"))


def unrated_films_for_user(spark: SparkSession, base_dir: str, user_id: int | None = None) -> DataFrame:
    """Catalogue films the user has no rating row for (any stars).

    Without ``user_id`` the most active user is chosen inside the plan; the
    user's rated films are a semi-join of the log against that one-row frame.
    """
    log = ratings(spark, base_dir)
    if user_id is None:
        rated = log.join(F.broadcast(most_active_user(log)), "user_id", "left_semi")
    else:
        rated = log.where(F.col("user_id") == F.lit(user_id))
    return films(spark, base_dir).join(rated.select("film_id"), "film_id", "left_anti").select("film_id", "title")


def film_also_liked(spark: SparkSession, base_dir: str, liked: int = 4, k: int = 5) -> DataFrame:
    """For every film, the ``k`` films whose likers are most nearly the same, with their titles.

    A current rating of ``liked`` stars or more is a like. The similarity of two
    films is the number of users who like both over those who like either.
    """
    likes = materialize(current_ratings(ratings(spark, base_dir)).where(F.col("stars") >= liked).select("user_id", "film_id"))
    counts = materialize(numbered(likes.groupBy("film_id").agg(F.count("*").alias("n")), [F.col("film_id")], "film_no"))
    # Films are numbered in the order of their ids, so equal fractions are left out in that order, too.
    pairs = shared_owners(likes.join(counts, "film_id"), "user_id", "film_no", counts.count(), best=k)
    one = counts.select("film_no", "film_id", F.col("n").alias("n_one"))
    other = counts.select(F.col("film_no").alias("other"), F.col("film_id").alias("other_film_id"), F.col("n").alias("n_other"))
    similar = pairs.join(one, "film_no").join(other, "other").withColumn(
        "similarity", F.col("n_both") / (F.col("n_one") + F.col("n_other") - F.col("n_both")))
    order = Window.partitionBy("film_id").orderBy(F.desc("similarity"), "other_film_id")
    top = similar.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = films(spark, base_dir).select(F.col("film_id").alias("other_film_id"), F.col("title").alias("other_title"))
    return top.join(titles, "other_film_id", "left").select("film_id", "rank", "other_film_id", "other_title", "n_both", "similarity")


def rating_exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating log without exact repeats (nulls equal to each other)."""
    return ratings(spark, base_dir).distinct()


def rating_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and distinct users, films and whole rows of the rating log."""
    log = ratings(spark, base_dir)
    counts = log.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                     F.count_distinct("film_id").alias("n_films"))
    distinct_rows = log.distinct().agg(F.count(F.lit(1))).scalar()
    return counts.select("n_rows", F.lit(len(log.columns)).alias("n_cols"), "n_users", "n_films",
                         distinct_rows.alias("n_distinct_rows"))


def film_index_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index films by rating count, then map each index back to its film id and title."""
    index = frequency_index(ratings(spark, base_dir), "film_id", "film_index", index_type="int")
    inverse = index.select("film_index", F.col("film_id").alias("restored_id"))
    titles = films(spark, base_dir).select(F.col("film_id").alias("restored_id"), "title")
    return (index.join(inverse, "film_index").join(titles, "restored_id", "left")
            .select("film_id", "n", "film_index", "restored_id", "title"))


def rating_prediction_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of predicting each current rating by its film's mean stars.

    A film's squared errors around its mean follow from its count, sum and sum
    of squares, so no rating is joined with its film's mean.
    """
    stars = F.col("stars").cast("bigint")
    films_ = current_ratings(ratings(spark, base_dir)).groupBy("film_id").agg(
        F.count("*").alias("n"), F.sum(stars).alias("s"), F.sum(stars * stars).alias("q"))
    errors = F.sum((F.col("n") * F.col("q") - F.col("s") * F.col("s")) / F.col("n"))
    return films_.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sqrt(errors / F.sum("n")).alias("rmse"))


_CURRENT = r"""
WITH cur AS (
  SELECT user_id, film_id, arg_max(stars, (rated_at, stars)) AS stars, max(rated_at) AS rated_at
  FROM film_ratings WHERE stars BETWEEN 1 AND 5 GROUP BY user_id, film_id)
"""

CURRENT_RATINGS_BUILD_SQL = _CURRENT + "SELECT user_id, film_id, stars, rated_at FROM cur"

FILM_RATING_HISTOGRAM_BY_YEAR_SQL = _CURRENT + r"""
SELECT f.release_year, count(DISTINCT c.film_id) AS n_films, count(*) AS n_ratings, avg(c.stars) AS mean_stars,
  count(*) FILTER (WHERE c.stars = 1) AS n1, count(*) FILTER (WHERE c.stars = 2) AS n2,
  count(*) FILTER (WHERE c.stars = 3) AS n3, count(*) FILTER (WHERE c.stars = 4) AS n4,
  count(*) FILTER (WHERE c.stars = 5) AS n5
FROM cur c LEFT JOIN films f USING (film_id) GROUP BY f.release_year
"""

FILM_RATING_SUMMARY_SQL = _CURRENT + r"""
SELECT c.film_id, f.title, count(*) AS n_ratings, avg(c.stars) AS mean_stars,
  count(*) FILTER (WHERE c.stars = 1) AS n1, count(*) FILTER (WHERE c.stars = 2) AS n2,
  count(*) FILTER (WHERE c.stars = 3) AS n3, count(*) FILTER (WHERE c.stars = 4) AS n4,
  count(*) FILTER (WHERE c.stars = 5) AS n5
FROM cur c LEFT JOIN films f USING (film_id) GROUP BY c.film_id, f.title
"""

FILM_TITLE_SORT_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY title COLLATE "binary", film_id) AS INTEGER) AS position, film_id, title
FROM films ORDER BY title COLLATE "binary", film_id LIMIT 20
"""

MOST_RATED_FILMS_SQL = r"""
WITH c AS (SELECT film_id, count(*) AS n FROM film_ratings GROUP BY film_id ORDER BY n DESC, film_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY n DESC, film_id) AS INTEGER) AS rank, c.film_id, f.title, c.n
FROM c LEFT JOIN films f USING (film_id)
"""

FILM_TITLE_CONTAINS_SQL = "SELECT film_id, title FROM films WHERE contains(title, 'Night')"

UNRATED_FILMS_FOR_USER_SQL = r"""
WITH u AS (SELECT user_id FROM film_ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT film_id, title FROM films
WHERE film_id NOT IN (SELECT film_id FROM film_ratings WHERE user_id = (SELECT user_id FROM u) AND film_id IS NOT NULL)
"""

RATING_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM film_ratings"

RATING_DISTINCT_COUNTS_SQL = r"""
SELECT count(*) AS n_rows, 5 AS n_cols, count(DISTINCT user_id) AS n_users, count(DISTINCT film_id) AS n_films,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM film_ratings)) AS n_distinct_rows
FROM film_ratings
"""

FILM_INDEX_ROUNDTRIP_SQL = r"""
WITH i AS (SELECT film_id, count(*) AS n,
                  CAST(row_number() OVER (ORDER BY count(*) DESC, film_id) - 1 AS INTEGER) AS film_index
           FROM film_ratings GROUP BY film_id)
SELECT i.film_id, i.n, i.film_index, i.film_id AS restored_id, f.title FROM i LEFT JOIN films f USING (film_id)
"""

RATING_PREDICTION_RMSE_SQL = _CURRENT + r"""
, m AS (SELECT film_id, avg(stars) AS p FROM cur GROUP BY film_id)
SELECT count(*) AS n, sqrt(avg((stars - p) * (stars - p))) AS rmse FROM cur JOIN m USING (film_id)
"""


def current_star_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of current ratings per star value (1 to 5) over all films."""
    return (current_ratings(ratings(spark, base_dir)).groupBy("stars")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("stars"))


CURRENT_STAR_HISTOGRAM_SQL = _CURRENT + "SELECT stars, count(*) AS n FROM cur GROUP BY stars ORDER BY stars"

FILM_WAREHOUSE_PUBLISH_SQL = """
SELECT 'filmdb' AS database, 'film_ratings' AS table_name, (SELECT count(*) FROM (DESCRIBE film_ratings))::INT AS n_columns,
       (SELECT count(*) FROM film_ratings) AS n_rows
UNION ALL SELECT 'filmdb', 'film_reviews', (SELECT count(*) FROM (DESCRIBE film_reviews))::INT, (SELECT count(*) FROM film_reviews)
UNION ALL SELECT 'filmdb', 'films', (SELECT count(*) FROM (DESCRIBE films))::INT, (SELECT count(*) FROM films)
ORDER BY 1, 2
"""

FILM_ALSO_LIKED_SQL = _CURRENT + r"""
, l AS (SELECT user_id, film_id FROM cur WHERE stars >= 4),
n AS (SELECT film_id, count(*) AS n FROM l GROUP BY film_id),
b AS (SELECT a.film_id, o.film_id AS other_film_id, count(*) AS n_both
      FROM l a JOIN l o ON a.user_id = o.user_id AND a.film_id <> o.film_id GROUP BY ALL),
s AS (SELECT b.*, n_both / (x.n + y.n - n_both) AS similarity
      FROM b JOIN n x ON x.film_id = b.film_id JOIN n y ON y.film_id = b.other_film_id),
r AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, other_film_id) AS rank FROM s)
SELECT r.film_id, rank, other_film_id, title AS other_title, n_both, similarity
FROM r LEFT JOIN films f ON f.film_id = other_film_id WHERE rank <= 5
"""
