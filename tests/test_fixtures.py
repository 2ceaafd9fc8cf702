"""Small made-up inputs with known answers: dirty lines, awkward text, groups,
boundaries, metrics against Spark's evaluators and planted model data."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from quarry.functions.text import ascii_only_words, unicode_words, whitespace_tokens
from quarry.operators import metrics, profile
from quarry.plans import members, purchases


def lines(spark, values):
    return spark.createDataFrame([("f.csv", v) for v in values], "file_name string, line string")


def test_purchase_totals(spark):
    # One made-up customer per case: padding and leading zeros, a refund, tiny and huge amounts, a broken number.
    cases = {
        1: (["1,900,0.10", " 01 ,901, 0.20 ", "001,900,0.30"], 0.6),
        2: (["2,900,5", "2,900,-8.25"], -3.25),
        3: (["3,900,0.0000000000004"] * 5, 2e-12),
        4: (["4,900," + "9" * 30], 1e30),
        5: (["5,900,1.5\r", "5,900,2.5"], 2.5),
    }
    broken = ["6,900", "6,900,1,1", "6,x,1", "x,900,1", "6,900,", "6,900,1e3", "6,900,.5", ""]
    df = lines(spark, [line for given, _ in cases.values() for line in given] + broken)
    got = {r.customer_id: r.total for r in purchases.spend_per_customer(df).collect()}
    assert got == {c: pytest.approx(total, rel=1e-12) for c, (_, total) in cases.items()}


def test_csv_keeps_texts_as_they_are(spark, tmp_path):
    from quarry.plans import visits
    texts = ["", "a\nb", 'say "hi", \\ there', " padded ", None, "\\", "x"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "country string, age int")
    visits.export_csv(df, str(tmp_path / "csv"))
    assert {r.age: r.country for r in visits.read_csv_inferred(spark, str(tmp_path / "csv")).collect()} == dict(enumerate(texts))


def test_written_lines_are_read_back_with_their_file(spark, tmp_path):
    from quarry.sources.text import text_scan, write_lines
    texts = ["one", "", " two\t", "é"]
    write_lines(spark.createDataFrame([(t,) for t in texts], "line string"), str(tmp_path / "lines"))
    rows = text_scan(spark, str(tmp_path / "lines")).collect()
    assert sorted(r.line for r in rows) == sorted(texts)
    assert all("/lines/part-" in r.file_name for r in rows)


def test_member_lines_strict_and_lenient(spark, tmp_path):
    # Made-up member lines: one good, the rest each broken in one way.
    df = lines(spark, ["1,Ann,034,10", "2,Bob,,5", "3,\"Lee, Jr\",40,2", "4,Cy,41,NaN", "id,name,age,friends",
                       "5,Di,50", " 6 , Ed , 30 , 7 "])
    checked = members.check_member_lines(df, str(tmp_path / "q"))
    valid = sorted((r.id, r.name, r.age, r.num_friends) for r in checked.valid.collect())
    assert valid == [(1, "Ann", 34, 10), (6, "Ed", 30, 7)]
    assert checked.quarantine().count() == 5
    with pytest.raises(Exception):
        members.check_member_lines(df, str(tmp_path / "strict"), strict=True)
    means = {r.age: r.mean_friends for r in members.mean_friends_by_age(df).collect()}
    assert means == {34: 10.0, 30: 7.0, None: None}


def test_awkward_text(spark):
    # Made-up text with accents, a superscript, underscores, full-width letters and blank runs.
    df = spark.createDataFrame([("Été x² snake_case can't ＦＵＬＬ",), ("",), (None,), (" a\tb  ",)], "t string")
    rows = df.select(unicode_words("t").alias("w"), whitespace_tokens("t").alias("k")).collect()
    assert list(rows[0].w) == ["été", "x²", "snake_case", "can", "t", "ｆｕｌｌ"]
    assert list(rows[1].w) == [] and list(rows[1].k) == [""]
    assert rows[2].w is None and rows[2].k is None
    assert list(rows[3].k) == ["", "a", "b"]
    ascii_rows = df.select(ascii_only_words(unicode_words("t")).alias("a")).collect()
    assert list(ascii_rows[0].a) == ["t", "x", "snake_case", "can", "t"]


def test_groups_with_null_keys_and_constant_columns(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, None), (None, 1, 7), ("b", None, None)],
                               "k string, x int, y int")
    stats = {r.k: r for r in profile.group_stats(df, ["k"], {"x": "x", "y": "y"}).collect()}
    assert stats[None].n == 1 and stats["b"].avg_x is None and stats["a"].sum_y == 5
    corr = profile.correlations(df, [("x", "y")]).collect()[0]
    assert corr.n == 2 and corr.r is None  # x is constant over the rows where both are present
    desc = {r.column: r for r in profile.describe_stats(df, ["x"]).collect()}
    assert desc["x"].n == 3 and desc["x"].stddev == 0.0 and desc["x"].mean == 1.0


def test_metrics_match_spark_evaluators(spark):
    # Four different confusion counts, and class 2 is never predicted.
    rows = [(1.0, 1.0)] * 5 + [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(2.0, 1.0)] * 2
    df = spark.createDataFrame(rows, "label double, prediction double")
    c = metrics.confusion_counts(df.where("label < 2")).collect()[0]
    assert (c.tp, c.tn, c.fp, c.fn) == (5, 4, 3, 2)
    b = metrics.binary_metrics(metrics.confusion_counts(df.where("label < 2"))).collect()[0]
    assert (b.recall, b.precision, b.accuracy) == (pytest.approx(5 / 7), pytest.approx(5 / 8), pytest.approx(9 / 14))
    m = metrics.multiclass_metrics(df).collect()[0]
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert m.accuracy == pytest.approx(ev.evaluate(df, {ev.metricName: "accuracy"}))
    assert m.weighted_precision == pytest.approx(ev.evaluate(df, {ev.metricName: "weightedPrecision"}))
    reg = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (3.0, 3.5), (4.0, 3.0)], "label double, prediction double")
    r = metrics.regression_metrics(reg).collect()[0]
    rev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    assert r.mse == pytest.approx(rev.evaluate(reg, {rev.metricName: "mse"}))
    assert r.r2 == pytest.approx(rev.evaluate(reg, {rev.metricName: "r2"}))
    assert metrics.rmse(reg).collect()[0].rmse == pytest.approx(rev.evaluate(reg, {rev.metricName: "rmse"}))


def test_age_boundaries(spark, sf0001):
    from quarry.functions import udfs
    df = spark.createDataFrame([(30, 2), (31, 3), (None, 4)], "age int, pages int")
    out = df.select(udfs.age_group(F.col("age")).alias("g"), udfs.years_left(F.col("age")).alias("y"),
                    udfs.times(F.col("pages"), F.col("age")).alias("p")).collect()
    assert [tuple(r) for r in out] == [("young", 70, 60.0), ("senior", 69, 93.0), (None, None, None)]


def test_unseen_category_gets_zero_slots(spark):
    from quarry.plans.visits import assemble_visit_features, fit_visit_encoders
    schema = "country string, search_engine string, age int, repeat_visitor int, web_pages_viewed int, status int"
    # Made-up visits: three countries when fitting, a fourth only when scoring.
    fit = spark.createDataFrame([("A", "E1", 20, 0, 3, 0), ("A", "E2", 30, 1, 9, 1), ("B", "E1", 40, 0, 5, 0),
                                 ("C", "E1", 50, 1, 7, 1)], schema)
    score = spark.createDataFrame([("Z", "E1", 25, 0, 4, 0), ("C", "E2", 35, 1, 8, 1)], schema)
    rows = {tuple(r.features) for r in assemble_visit_features(score, fit_visit_encoders(fit)).collect()}
    # engines: E1 (index 0) gets slot 0, E2 is last (no slot); countries: A, B get slots, C is last
    assert rows == {(1.0, 0.0, 0.0, 25.0, 0.0, 4.0), (0.0, 0.0, 0.0, 35.0, 1.0, 8.0)}
