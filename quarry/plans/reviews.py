"""Film review texts: cleaning, tokens, term statistics, splits, samples and
length statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.functions.text import (ascii_only_words, code_points, english_stop_words, unicode_words,
                                   whitespace_tokens, word_count)
from quarry.ml.text import count_logit_pipeline, vocabulary_size
from quarry.operators import metrics
from quarry.operators.sampling import sample_by_key, split_side
from quarry.operators.terms import hashed_term_counts, term_counts, tf_idf
from quarry.session import read_table, scratch_path

SEED = 42
CLEAN_LABELS = ["0", "1"]


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_reviews")


def distinct_reviews(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("review_id", "review")) -> DataFrame:
    """One row per review id with the given columns.

    Re-deliveries are whole-row copies, so a plain ``distinct`` over the
    projected columns (a hash aggregate) equals one row per id, without the
    sort that ``dropDuplicates`` on a subset of columns needs.
    """
    return reviews(spark, base_dir).select(*columns).distinct()


def texts(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("review_id", "review")) -> DataFrame:
    """Distinct reviews with a non-null text."""
    return distinct_reviews(spark, base_dir, columns).where(F.col("review").isNotNull())


def remove_stop_words(df: DataFrame, tokens: str, out: str, stop_words: list[str] | None = None) -> DataFrame:
    """Spark ML's stop-word filter (a hash set on the JVM), case-insensitive."""
    remover = StopWordsRemover(inputCol=tokens, outputCol=out, caseSensitive=False,
                               stopWords=stop_words if stop_words is not None else english_stop_words())
    return remover.transform(df)


def refined_tokens(spark: SparkSession, base_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """``(review_id, refined)``: whitespace tokens without stop words."""
    tok = texts(spark, base_dir).select("review_id", whitespace_tokens(F.col("review")).alias("tokens"))
    return remove_stop_words(tok, "tokens", "refined", stop_words).select("review_id", "refined")


def review_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased tokens split at every whitespace character."""
    return texts(spark, base_dir).select("review_id", whitespace_tokens(F.col("review")).alias("tokens"))


def review_stopword_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens with English stop words removed, order and repeats kept."""
    return refined_tokens(spark, base_dir)


def review_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse ``(review_id, term, n)`` counts over the refined tokens."""
    return term_counts(refined_tokens(spark, base_dir), "review_id", "refined")


def review_hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse ``(review_id, bucket, n)`` counts in 2^18 hashed buckets."""
    return hashed_term_counts(refined_tokens(spark, base_dir), "review_id", "refined")


def review_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts weighted by ln((N + 1) / (df + 1))."""
    refined = refined_tokens(spark, base_dir)
    n_docs = refined.agg(F.count(F.lit(1))).scalar()
    return tf_idf(term_counts(refined, "review_id", "refined"), "review_id", n_docs)


def review_word_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unicode words of each review, and the same words reduced to ASCII."""
    words = unicode_words(F.col("review"))
    return distinct_reviews(spark, base_dir).select(
        "review_id", words.alias("words"), ascii_only_words(words).alias("ascii_words"))


def review_length_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length in code points and the number of tokens left after stop-word removal."""
    tok = texts(spark, base_dir).select("review_id", code_points(F.col("review")).alias("n_chars"),
                                        whitespace_tokens(F.col("review")).alias("tokens"))
    return (remove_stop_words(tok, "tokens", "refined")
            .select("review_id", "n_chars", F.size("refined").alias("n_tokens")))


def review_train_test_split(spark: SparkSession, base_dir: str, train_share: float = 0.75,
                            seed: int = SEED) -> DataFrame:
    """Each review id on a 'train' or 'test' side chosen by a hash of the id and seed."""
    return (reviews(spark, base_dir).select("review_id").distinct()
            .select("review_id", split_side(F.col("review_id"), train_share, seed).alias("side")))


def review_random_sample(spark: SparkSession, base_dir: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """``n`` whole reviews with distinct ids, every id equally likely, repeatable per seed."""
    return sample_by_key(reviews(spark, base_dir), "review_id", n, seed)


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose sentiment text is exactly '0' or '1' (compared as text, never cast)."""
    return reviews(spark, base_dir).where(F.col("sentiment").isin(*CLEAN_LABELS))


def review_label_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with a clean label, turned into a numeric 0.0/1.0 label."""
    return labelled(spark, base_dir).select("review_id", "review", F.col("sentiment").cast("float").alias("label"))


def review_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review length in code points per clean label."""
    return (labelled(spark, base_dir)
            .groupBy(F.col("sentiment").cast("float").alias("label"))
            .agg(F.avg(code_points(F.col("review"))).alias("mean_length")))


def review_length_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares of length on word count, from one pass of sums."""
    t = texts(spark, base_dir)
    x = word_count(F.col("review")).cast("double")
    y = code_points(F.col("review")).cast("double")
    return (t.select(x.alias("x"), y.alias("y"))
            .agg(F.regr_count("y", "x").alias("n"), F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2")))


def regression_fit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R squared and MSE of a fixed rule (2 + 6 x words) predicting review length."""
    t = texts(spark, base_dir)
    scored = t.select(code_points(F.col("review")).cast("double").alias("label"),
                      (F.lit(2.0) + F.lit(6.0) * word_count(F.col("review"))).alias("prediction"))
    return metrics.regression_metrics(scored)


_DISTINCT = "WITH r AS (SELECT DISTINCT * FROM film_reviews)\n"
_LOWER = "lower(replace(review, chr(304), 'i' || chr(775)))"

REVIEW_WORD_NORMALIZE_SQL = _DISTINCT + f"""
, w AS (SELECT review_id, regexp_extract_all({_LOWER}, '[\\p{{L}}\\p{{N}}_]+') AS words FROM r)
SELECT review_id, words,
       list_filter(list_transform(words, lambda x: regexp_replace(x, '[^\\x00-\\x7F]', '', 'g')), lambda x: x <> '')
         AS ascii_words
FROM w
"""

REVIEW_TRAIN_TEST_SPLIT_SQL = r"""
SELECT review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 100 < 75 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT review_id FROM film_reviews)
"""

REVIEW_LABEL_FILTER_SQL = r"""
SELECT review_id, review, CAST(sentiment AS FLOAT) AS label FROM film_reviews WHERE sentiment IN ('0', '1')
"""

REVIEW_LENGTH_BY_LABEL_SQL = r"""
SELECT CAST(sentiment AS FLOAT) AS label, avg(length(review)) AS mean_length
FROM film_reviews WHERE sentiment IN ('0', '1') GROUP BY 1
"""

REVIEW_LENGTH_REGRESSION_SQL = _DISTINCT + r"""
, xy AS (SELECT CAST(len(regexp_extract_all(review, '[\p{L}\p{N}_]+')) AS DOUBLE) AS x,
                CAST(length(review) AS DOUBLE) AS y FROM r WHERE review IS NOT NULL)
SELECT regr_count(y, x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM xy
"""

REGRESSION_FIT_METRICS_SQL = _DISTINCT + r"""
, s AS (SELECT CAST(length(review) AS DOUBLE) AS y,
               2.0 + 6.0 * len(regexp_extract_all(review, '[\p{L}\p{N}_]+')) AS p FROM r WHERE review IS NOT NULL)
SELECT count(*) AS n, avg((y - p) * (y - p)) AS mse,
       1 - sum((y - p) * (y - p)) / nullif(sum((y - (SELECT avg(y) FROM s)) * (y - (SELECT avg(y) FROM s))), 0) AS r2
FROM s
"""


def sentiment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(review_id, sentiment, refined, n_tokens)`` of every distinct review with text."""
    rows = texts(spark, base_dir, ("review_id", "review", "sentiment")).select(
        "review_id", "sentiment", whitespace_tokens(F.col("review")).alias("tokens"))
    return remove_stop_words(rows, "tokens", "refined").drop("tokens").withColumn("n_tokens", F.size("refined").cast("double"))


def fit_sentiment(rows: DataFrame) -> PipelineModel:
    """Logistic regression on term counts and token count, fitted on ``rows`` with a clean '0' or '1' as sentiment."""
    rows = rows.withColumn("label", F.col("sentiment").cast("double"))
    return count_logit_pipeline(vocabulary_size(rows, "refined"), "refined", ["n_tokens"], "label").fit(rows)


def review_sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment predicted for held-out labelled reviews, by a model that saw training reviews only.

    The sides are those of :func:`review_train_test_split`.
    """
    rows = sentiment_features(spark, base_dir).where(F.col("sentiment").isin(*CLEAN_LABELS)).withColumn(
        "side", split_side(F.col("review_id"), 0.75, SEED))
    model = fit_sentiment(rows.where(F.col("side") == "train"))
    return model.transform(rows.where(F.col("side") == "test")).select(
        "review_id", F.col("sentiment").cast("double").alias("label"), "prediction", vector_to_array("probability")[1].alias("probability"))


def review_unlabelled_sentiment(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Sentiment predicted for reviews without a clean label, by a saved model of all labelled ones."""
    rows = sentiment_features(spark, base_dir)
    is_labelled = F.coalesce(F.col("sentiment").isin(*CLEAN_LABELS), F.lit(False))
    path = model_path or scratch_path(spark, "sentiment_model")
    fit_sentiment(rows.where(is_labelled)).write().overwrite().save(path)
    return PipelineModel.load(path).transform(rows.where(~is_labelled)).select(
        "review_id", "sentiment", "prediction", vector_to_array("probability")[1].alias("probability"))


def review_telling_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of the labelled reviews with how much more it is used in positive than in negative ones, highest first.

    ``score`` is the logarithm of the two shares of reviews that contain the
    word, each with one review added for and one against it.
    """
    rows = sentiment_features(spark, base_dir).where(F.col("sentiment").isin(*CLEAN_LABELS))
    positive = F.col("sentiment") == "1"
    sides = rows.agg(F.count_if(positive).alias("p"), F.count_if(~positive).alias("n"))
    words = rows.select("sentiment", F.explode(F.array_distinct("refined")).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg"))
    share_pos = (F.col("n_pos") + 1) / (sides.select("p").scalar() + 2)
    share_neg = (F.col("n_neg") + 1) / (sides.select("n").scalar() + 2)
    return counts.withColumn("score", F.log(share_pos) - F.log(share_neg)).orderBy(F.desc("score"), "word")


def review_key_phrases(spark: SparkSession, base_dir: str, phrases_of: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """Phrases found by a function from a review's tokens to any number of phrases, most frequent first.

    By default, runs of two or more tokens without a stop word between them.
    """
    find = udfs.on_lists(phrases_of or udfs.runs_without(english_stop_words()), "array<string>")
    tokens = F.array_remove(whitespace_tokens(F.col("review")), "")
    found = texts(spark, base_dir).select("review_id", F.explode(find(tokens)).alias("phrase"))
    per_review = found.groupBy("phrase", "review_id").agg(F.count("*").alias("n"))
    return (per_review.groupBy("phrase").agg(F.sum("n").alias("n"), F.count("*").alias("n_reviews"))
            .select("phrase", F.size(F.split("phrase", " ")).alias("n_words"), "n", "n_reviews").orderBy(F.desc("n"), "phrase"))
