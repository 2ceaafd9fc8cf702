"""Mail from the ham and spam folders: folder statistics and a naive Bayes filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ALNUM_PATTERN, code_points, unicode_words
from quarry.ml.text import NaiveBayes
from quarry.operators.sampling import split_side
from quarry.session import read_table

SEED = 42


def messages(spark: SparkSession, base_dir: str,
             columns: tuple[str, ...] = ("message_id", "folder", "subject", "body")) -> DataFrame:
    """One row per message id with the given columns.

    Re-deliveries are whole-row copies, so ``distinct`` over the projected
    columns (a hash aggregate) equals one row per id.
    """
    return read_table(spark, base_dir, "mail_messages").select(*columns).distinct()


def mail_message_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per folder: messages, mean body length in code points, share of upper-case subjects."""
    subject = F.col("subject")
    upper = subject.isNotNull() & subject.rlike(r"\p{L}") & (subject == F.upper(subject))
    return (messages(spark, base_dir).groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.avg(code_points(F.col("body"))).alias("mean_body_chars"),
                 F.avg(F.when(upper, 1.0).otherwise(0.0)).alias("upper_subject_share")))


def message_words() -> Column:
    """Words of a message's subject and body."""
    return unicode_words(F.concat_ws(" ", F.coalesce(F.col("subject"), F.lit("")), F.col("body")), ALNUM_PATTERN)


def fit_spam_filter(mail: DataFrame) -> NaiveBayes:
    """Multinomial naive Bayes over the words of ``mail(folder, subject, body)``; predicts 1 for spam from ``words``."""
    rows = mail.select(message_words().alias("words"), F.when(F.col("folder") == "spam", 1.0).otherwise(0.0).alias("label"))
    return NaiveBayes.fit(rows, "words", "label")


def mail_spam_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on subject and body words; scores held-out messages."""
    rows = messages(spark, base_dir).withColumn("side", split_side(F.col("message_id"), 0.75, SEED))
    model = fit_spam_filter(rows.where(F.col("side") == "train"))
    test = rows.where(F.col("side") == "test").select(
        "message_id", F.when(F.col("folder") == "spam", 1.0).otherwise(0.0).alias("label"), message_words().alias("words"))
    return test.select("message_id", "label").join(model.predict(test, "message_id", "words"), "message_id")


MAIL_MESSAGE_STATS_SQL = r"""
SELECT folder, count(*) AS n_messages, avg(length(body)) AS mean_body_chars,
       avg(CASE WHEN subject IS NOT NULL AND regexp_matches(subject, '\p{L}') AND subject = upper(subject)
                THEN 1.0 ELSE 0.0 END) AS upper_subject_share
FROM (SELECT DISTINCT * FROM mail_messages) GROUP BY folder
"""
