"""Matrix factorisation of current film ratings and unseen-film recommendations."""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quarry.ml.recommend import fit_als, number_ids, recommend_unseen
from quarry.operators import metrics
from quarry.operators.encode import numbered
from quarry.operators.ratings import current_ratings, valid_ratings
from quarry.operators.sampling import split_side
from quarry.plans.films import films, ratings
from quarry.session import materialize, read_table, scratch_path

log = logging.getLogger(__name__)
SEED = 42


def film_rating_als(spark: SparkSession, base_dir: str, report: dict | None = None) -> DataFrame:
    """Fit ALS on 75% of current ratings and predict the held-out 25%.

    The split hashes the (user, film) pair with a fixed seed. Test pairs
    whose user or film never occurs in training are dropped (cold start);
    their number and the test RMSE are logged and put in ``report``.
    """
    cur = current_ratings(ratings(spark, base_dir))
    pair = F.concat_ws("/", F.col("user_id"), F.col("film_id"))
    numbered = cur.join(number_ids(cur, "user_id"), "user_id").join(number_ids(cur, "film_id"), "film_id")
    split = materialize(numbered.withColumn("side", split_side(pair, 0.75, SEED)))
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    model = fit_als(train, "user_id_no", "film_id_no", "stars", seed=SEED)
    scored = materialize(model.transform(test).select("user_id", "film_id", "stars", "prediction"))
    n_test = test.count()
    fit = metrics.rmse(scored, "stars", "prediction").collect()[0]
    dropped = n_test - fit.n
    log.info("film_rating_als: %d test pairs dropped as unknown, RMSE %s", dropped, fit.rmse)
    if report is not None:
        report.update(dropped=dropped, rmse=fit.rmse)
    return scored


def film_mean_rmse(train: DataFrame, pairs: DataFrame) -> float | None:
    """Error of predicting the stars of ``pairs`` by their film's mean in ``train``, from sums per film."""
    means = train.groupBy("film_id").agg(F.avg("stars").alias("m"))
    sums = pairs.groupBy("film_id").agg(F.count("*").alias("n"), F.sum("stars").alias("s"), F.sum(F.col("stars") * F.col("stars")).alias("q"))
    squares = F.col("q") - 2 * F.col("m") * F.col("s") + F.col("n") * F.col("m") * F.col("m")
    return sums.join(means, "film_id").agg(F.sqrt(F.greatest(F.sum(squares), F.lit(0.0)) / F.sum("n"))).first()[0]


def film_als_selection(spark: SparkSession, base_dir: str, candidates: tuple[float, ...] = (0.01, 0.03, 0.1, 0.3),
                       model_path: str | None = None, report: dict | None = None) -> DataFrame:
    """Choose the rating model's regularisation on training ratings, then measure it on held-out ones.

    A quarter of the current ratings is the test side; a quarter of the rest
    validates the candidates. The best one (ties: the larger) is fitted again
    on all but the test side and saved. The error of predicting film means for
    the same test pairs is logged and put in ``report``.
    """
    cur = current_ratings(ratings(spark, base_dir))
    numbered = cur.join(number_ids(cur, "user_id"), "user_id").join(number_ids(cur, "film_id"), "film_id")
    pair = F.concat_ws("/", "user_id", "film_id")
    rows = materialize(numbered.withColumn("part", F.when(split_side(pair, 0.75, SEED) == "test", "test").when(
        split_side(pair, 0.75, SEED + 1) == "test", "validation").otherwise("fitting")))
    fitting, validation, test = (rows.where(F.col("part") == p) for p in ("fitting", "validation", "test"))

    def validated(reg: float) -> Row:
        model = fit_als(fitting, "user_id_no", "film_id_no", "stars", reg=reg, seed=SEED)
        return metrics.rmse(model.transform(validation), "stars", "prediction").first()

    with ThreadPoolExecutor(len(candidates)) as pool:  # small jobs, so the fits share the cluster
        errors = dict(zip(candidates, pool.map(validated, candidates), strict=True))
    chosen = min(candidates, key=lambda reg: (math.inf if errors[reg].rmse is None else errors[reg].rmse, -reg))
    train = rows.where(F.col("part") != "test")
    final = fit_als(train, "user_id_no", "film_id_no", "stars", reg=chosen, seed=SEED)
    final.write().overwrite().save(model_path or scratch_path(spark, "film_als"))
    scored = materialize(final.transform(test))
    rmse_test, by_mean = metrics.rmse(scored, "stars", "prediction").first().rmse, film_mean_rmse(train, scored)
    log.info("film_als_selection: regularisation %s, test RMSE %s, by film means %s", chosen, rmse_test, by_mean)
    if report is not None:
        report.update(film_mean_rmse=by_mean)
    return spark.createDataFrame(
        [(reg, e.n, e.rmse, reg == chosen, rmse_test if reg == chosen else None) for reg, e in errors.items()],
        "reg_param double, n_validation bigint, rmse_validation double, chosen boolean, rmse_test double")


def save_film_model(spark: SparkSession, base_dir: str, path: str) -> None:
    """Fit ALS on all current ratings and save it below ``path`` with the numbers of its users and films."""
    cur = materialize(current_ratings(ratings(spark, base_dir)))
    users, items = number_ids(cur, "user_id"), number_ids(cur, "film_id")
    model = fit_als(cur.join(users, "user_id").join(items, "film_id"), "user_id_no", "film_id_no", "stars", seed=SEED)
    model.write().overwrite().save(f"{path}/model")
    users.write.mode("overwrite").parquet(f"{path}/users")
    items.write.mode("overwrite").parquet(f"{path}/films")


def recommend_from(spark: SparkSession, base_dir: str, path: str, k: int, chosen: DataFrame | None = None) -> DataFrame:
    """The ``k`` best films, by the model saved in ``path``, that each user has no rating row for.

    For every user of the model, or those of ``chosen(user_id)``; users without
    a current rating get no rows, and their number is logged.
    """
    model = ALSModel.load(f"{path}/model")
    users, items = spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/films")
    wanted, log_rows = None, ratings(spark, base_dir)
    if chosen is not None:
        chosen = chosen.select("user_id").distinct()
        log.info("%d chosen users have no current rating", chosen.join(users, "user_id", "left_anti").count())
        wanted = users.join(chosen, "user_id", "left_semi")
        log_rows = log_rows.join(chosen, "user_id", "left_semi")
    seen = log_rows.select("user_id", "film_id").distinct().join(users, "user_id").join(items, "film_id")
    seen = materialize(seen.select("user_id_no", "film_id_no"))
    recs = recommend_unseen(model, seen, "user_id_no", "film_id_no", k, users=wanted)
    titles = films(spark, base_dir).select("film_id", "title")
    return (recs.join(users, "user_id_no").join(items, "film_id_no").join(titles, "film_id", "left")
            .select("user_id", "rank", "film_id", "title", "score"))


RECOMMENDED = "user_id bigint, rank int, film_id bigint, title string, score float"


def _recommend(spark: SparkSession, base_dir: str, k: int, chosen: DataFrame | None = None) -> DataFrame:
    """Fit and save the rating model and recommend from it; no rows without a valid rating."""
    if valid_ratings(ratings(spark, base_dir)).isEmpty():
        return spark.createDataFrame([], RECOMMENDED)
    path = scratch_path(spark, "film_model")
    save_film_model(spark, base_dir, path)
    return recommend_from(spark, base_dir, path, k, chosen)


def film_recommend_unseen(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every user with a current rating, the ``k`` best-scored films they have no rating row for, with titles."""
    return _recommend(spark, base_dir, k)


def film_recommend_chosen_users(spark: SparkSession, base_dir: str, k: int = 5, chosen: DataFrame | None = None) -> DataFrame:
    """The same for chosen users only, by default those who have written a review."""
    return _recommend(spark, base_dir, k, chosen if chosen is not None else read_table(spark, base_dir, "film_reviews"))


def latest_liked(current: DataFrame, liked: int = 4) -> DataFrame:
    """``(user_id, film_id)``: the film that each user with two ratings or more liked last, equal times by the greater id."""
    last = F.max(F.when(F.col("stars") >= liked, F.struct("rated_at", "film_id")))
    return current.groupBy("user_id").agg(F.count("*").alias("n"), last.alias("last")).where("n > 1 and last is not null").select(
        "user_id", "last.film_id")


def popularity_ranks(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """``(user_id, rank)`` of each held-out film among those the user has not rated in ``train``, most rated films first.

    A film's place among all films, less the user's own films before it.
    """
    counts = train.groupBy("film_id").agg(F.count("*").alias("n"))
    places = numbered(counts, [F.desc("n"), F.asc("film_id")], "place").select("film_id", "place")
    held = held_out.join(places, "film_id").select("user_id", F.col("place").alias("held_place"))
    own = train.join(places, "film_id").select("user_id", "place")
    before = F.count_if(F.col("place") < F.col("held_place"))
    return own.join(held, "user_id").groupBy("user_id", "held_place").agg(before.alias("own")).select(
        "user_id", (F.col("held_place") - F.col("own") + 1).alias("rank"))


def film_recommend_evaluation(spark: SparkSession, base_dir: str, longest: int = 10) -> DataFrame:
    """How often the film a user liked last is among the first ``k`` recommended, by the rating model and by popularity.

    That film is held out from the training ratings; one that nobody else has rated is a miss.
    """
    cur = materialize(current_ratings(ratings(spark, base_dir)))
    held = materialize(latest_liked(cur))
    train = materialize(cur.join(held, ["user_id", "film_id"], "left_anti"))
    users, items = number_ids(train, "user_id"), number_ids(train, "film_id")
    numbered_train = materialize(train.join(users, "user_id").join(items, "film_id"))
    model = fit_als(numbered_train, "user_id_no", "film_id_no", "stars", seed=SEED)
    sought = held.join(users, "user_id").join(items, "film_id").select("user_id_no", "film_id_no")
    recommended = recommend_unseen(model, numbered_train, "user_id_no", "film_id_no", longest, sought=sought)
    by_model = recommended.join(users, "user_id_no").join(items, "film_id_no").join(held, ["user_id", "film_id"]).select("user_id", "rank")

    def hits(ranks: DataFrame, name: str) -> DataFrame:
        per_rank = ranks.where(F.col("rank") <= longest).groupBy(F.col("rank").cast("int").alias("k")).agg(F.count("*").alias("n"))
        ks = spark.range(1, longest + 1).select(F.col("id").cast("int").alias("k")).join(F.broadcast(per_rank), "k", "left")
        so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("k"))  # one row per length of the list
        return ks.select("k", so_far.alias(name))

    n_users = held.count()
    return hits(by_model, "hits_model").join(hits(popularity_ranks(train, held), "hits_popular"), "k").select(
        "k", F.lit(n_users).cast("bigint").alias("n_users"), "hits_model", "hits_popular").orderBy("k")
