"""Settings tables, phrases by users' functions, the published warehouse, sorted mail and chosen models."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.operators import warehouse
from quarry.plans import configs, feed_quality, film_models, films, reviews
from quarry.session import read_table
from quarry.streaming.mail import NEW_MAIL, mail_stream_spam_filter
from tests.oracle import assert_same


def test_settings_of_small_files(spark, tmp_path):
    # Made-up files: a repeated name, an empty value, a nameless property, and one that is not well-formed.
    files = {"conf/a.xml": ["<?xml version=\"1.0\" encoding=\"UTF-8\"?>", "<configuration><property><name> x </name><value>1</value></property>",
                            "<property><name>x</name><value> 2", " </value></property><property><value>9</value></property>",
                            "<property><name>y</name><value/></property></configuration>"],
             "conf/b.xml": ["<configuration><group><property><name>x</name></property></group>", "<property><name>y</name></property></configuration>"],
             "conf/c.xml": ["<configuration><property><name>x</name><value>7</value></property>"]}
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows[::-1], "file_name string, line_no bigint, line string")
    got = configs.property_table(lines, str(tmp_path / "bad"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("conf/a.xml", "x", "2", 2), ("conf/a.xml", "y", None, 1), ("conf/b.xml", "x", None, 2), ("conf/b.xml", "y", None, 1)]
    assert [r.file_name for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["conf/c.xml"]
    assert configs.property_table(lines.limit(0), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_feed_report_and_warehouse(spark, request, data):
    base = request.getfixturevalue(data)
    assert_same(feed_quality.feed_quality_report(spark, base), base, feed_quality.FEED_QUALITY_REPORT_SQL)
    assert_same(films.film_warehouse_publish(spark, base), base, films.FILM_WAREHOUSE_PUBLISH_SQL, ordered=True)


def test_listing_an_absent_database_is_an_error(spark):
    with pytest.raises(KeyError):
        warehouse.list_tables(spark, ["no_such_database"])


def test_functions_on_lists(spark):
    rows = spark.createDataFrame([(1, ["a", "the", "b", "c", "d", "the", "e", "f"]), (2, []), (3, None)], "id int, words array<string>")
    runs, length = udfs.on_lists(udfs.runs_without(["The"]), "array<string>"), udfs.on_lists(len, "int")
    got = {r.id: (r.runs, r.n) for r in rows.select("id", runs("words").alias("runs"), length("words").alias("n")).collect()}
    assert got == {1: (["b c d", "e f"], 8), 2: ([], 0), 3: (None, None)}


def test_phrases_match_a_plain_count(spark, sf001):
    from quarry.functions.text import english_stop_words
    stop, counts = set(english_stop_words()), {}
    for row in reviews.review_tokenize(spark, sf001).collect():
        run = []
        for token in [*(t for t in row.tokens if t), None]:
            if token is not None and token not in stop:
                run.append(token)
                continue
            if len(run) > 1:
                counts.setdefault(" ".join(run), []).append((row.review_id, len(run)))
            run = []
    want = [(p, hits[0][1], len(hits), len({r for r, _ in hits})) for p, hits in counts.items()]
    got = [tuple(r) for r in reviews.review_key_phrases(spark, sf001).collect()]
    assert got == sorted(want, key=lambda r: (-r[2], r[0].encode()))
    first = reviews.review_key_phrases(spark, sf001, lambda tokens: tokens[:1])
    assert first.agg(F.sum("n")).first()[0] == sum(1 for r in reviews.review_tokenize(spark, sf001).collect() if any(r.tokens))


def test_new_mail_is_sorted_once_in_any_order(spark, tmp_path, sf001):
    whole = mail_stream_spam_filter(spark, sf001).collect()
    mail = read_table(spark, sf001, "mail_messages")
    folder, work = str(tmp_path / "landing"), str(tmp_path / "work")
    table = os.path.join(folder, "mail_messages.parquet")
    mail.where(F.col("received_at") < NEW_MAIL).write.parquet(table)
    new = mail.where(F.col("received_at") >= NEW_MAIL)
    assert mail_stream_spam_filter(spark, folder, work).count() == 0
    new.where("message_id % 2 = 0").repartition(3).write.mode("append").parquet(table)
    mail_stream_spam_filter(spark, folder, work, max_files_per_trigger=1)
    new.repartition(2).write.mode("append").parquet(table)  # the first half is delivered again
    got = mail_stream_spam_filter(spark, folder, work, max_files_per_trigger=1).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, whole))
    truth = {r.message_id: r.folder for r in new.select("message_id", "folder").collect()}
    assert len(got) == len(truth)
    assert sum(truth[r.message_id] == r.predicted_folder for r in got) >= 0.9 * len(got)


def test_chosen_regularisation(spark, sf0001):
    report = {}
    rows = film_models.film_als_selection(spark, sf0001, candidates=(0.01, 0.1), report=report).collect()
    best = min(rows, key=lambda r: (r.rmse_validation, -r.reg_param))
    assert [r.reg_param for r in rows if r.chosen] == [best.reg_param] and len({r.n_validation for r in rows}) == 1
    assert all((r.rmse_test is not None) == r.chosen for r in rows) and report["film_mean_rmse"] > 0


def test_unlabelled_reviews_get_a_sentiment(spark, sf001):
    got = reviews.review_unlabelled_sentiment(spark, sf001).collect()
    stored = reviews.texts(spark, sf001, ("review_id", "review", "sentiment")).where("sentiment is null or sentiment not in ('0', '1')")
    assert sorted(r.review_id for r in got) == sorted(r.review_id for r in stored.collect())
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in got)
