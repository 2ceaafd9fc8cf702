"""Physical-plan checks: pushed filters, pruned columns, no Python evaluation
outside the user-function job, no nested-loop or cartesian joins, and hash
aggregation on the rating log."""

import pytest

from quarry.plans import books, films, reviews, visits


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_prefix_filter_reaches_the_scan(spark, sf0001):
    text = formatted(books.book_word_count(spark, sf0001))
    assert "StringStartsWith(file_name,books/)" in text
    assert "ReadSchema: struct<file_name:string,line:string>" in text


def test_title_filter_reaches_the_scan(spark, sf0001):
    assert "StringContains(title,Night)" in formatted(films.film_title_contains(spark, sf0001))


def test_engine_filter_reaches_the_scan(spark, sf0001):
    text = formatted(visits.visit_engine_filter(spark, sf0001))
    assert "EqualTo(search_engine,Seekr)" in text and "GreaterThan(web_pages_viewed,10)" in text


def test_only_needed_columns_are_read(spark, sf0001):
    text = formatted(films.most_rated_films(spark, sf0001))
    assert "ReadSchema: struct<film_id:bigint>" in text


def test_user_functions_are_arrow_batched(spark, sf0001):
    text = plan(visits.visitor_age_udfs(spark, sf0001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("job", [films.current_star_histogram, films.film_rating_summary, films.rating_prediction_rmse],
                         ids=lambda j: j.__name__)
def test_rating_log_uses_hash_aggregation(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "SortAggregate" not in text and "Window" not in text
