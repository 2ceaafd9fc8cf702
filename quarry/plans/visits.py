"""Labelled web visits (``site_visits``): profiling, projections, filters,
encodings, row functions, CSV export and rule-based evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.operators import metrics, profile
from quarry.operators.encode import frequency_index, one_hot
from quarry.session import materialize, read_table, scratch_path

NUMERIC = ["age", "repeat_visitor", "web_pages_viewed", "status"]


def visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_visits")


def visit_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns in table order with type, row count and null count."""
    return profile.schema_profile(visits(spark, base_dir))


def visit_describe_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric column."""
    return profile.describe_stats(visits(spark, base_dir), NUMERIC)


def visit_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of pages viewed and of age against conversion status."""
    return profile.correlations(visits(spark, base_dir),
                                [("web_pages_viewed", "status"), ("age", "status")])


def visit_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country (null its own group): n and mean/sum/max/min of age, pages and status."""
    return profile.group_stats(visits(spark, base_dir), ["country"],
                               {"age": "age", "web_pages_viewed": "pages", "status": "status"})


def engine_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct search engine values, null included, each with the number of them."""
    return profile.distinct_with_total(visits(spark, base_dir), "search_engine")


def search_engine_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search engine values indexed by frequency (0.0 = most frequent)."""
    return frequency_index(visits(spark, base_dir), "search_engine", index="engine_index")


def visit_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries indexed by frequency with a one-hot vector of k - 1 slots."""
    idx = frequency_index(visits(spark, base_dir), "country", index="country_index")
    return idx.select("country", "n", "country_index", one_hot(F.col("country_index"), F.lit(idx.count())).alias("one_hot"))


def complete_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits with country, search engine and age all present (repeats kept)."""
    return visits(spark, base_dir).where(F.col("country").isNotNull() & F.col("search_engine").isNotNull()
                                         & F.col("age").isNotNull())


CATEGORIES = ("search_engine", "country")


def fit_visit_encoders(fit_rows: DataFrame) -> list[tuple[str, DataFrame, int]]:
    """Frequency indexes of engine and country learned from ``fit_rows``.

    Each category table is materialised once and its size counted; like
    StringIndexer's labels, the number of categories is model-sized.
    """
    encoders = []
    for col in CATEGORIES:
        table = materialize(frequency_index(fit_rows, col, index=f"{col}_idx").drop("n"))
        k = table.count()
        encoders.append((col, table, k))
    return encoders


def with_category_indexes(rows: DataFrame, encoders: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """``rows`` with each category's index; an unseen one gets the last index, which one-hot codes as all zeros."""
    for col, table, k in encoders:
        index = f"{col}_idx"
        rows = rows.join(table, col, "left").withColumn(index, F.coalesce(index, F.lit(float(k - 1))))
    return rows


def assemble_visit_features(rows: DataFrame, encoders: list[tuple[str, DataFrame, int]] | None = None,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """``features`` = one-hot engine, one-hot country (k - 1 slots each), age,
    repeat_visitor, web_pages_viewed; plus ``status`` and any ``keep`` columns.

    ``encoders`` come from :func:`fit_visit_encoders` (default: fitted on
    ``rows``); a category unseen when fitting gets all-zero slots, and every
    row has the same length.
    """
    encoders = encoders if encoders is not None else fit_visit_encoders(rows)
    parts = [one_hot(F.col(f"{col}_idx"), F.lit(k)) for col, _, k in encoders]
    numbers = F.array(*[F.col(c).cast("double") for c in ("age", "repeat_visitor", "web_pages_viewed")])
    return with_category_indexes(rows, encoders).select(F.concat(*parts, numbers).alias("features"), "status", *keep)


def visit_feature_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visit feature vector as an array of doubles, with the status label."""
    return assemble_visit_features(complete_visits(spark, base_dir))


def visit_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projection with derived age columns and a constant source tag."""
    age = F.col("age")
    return visits(spark, base_dir).select(
        "country", "age", (age + 10).alias("age_after_10_yrs"), age.cast("double").alias("age_double"),
        "web_pages_viewed", F.lit("site_visits").alias("source"))


def visit_engine_filter(spark: SparkSession, base_dir: str, engine: str = "Seekr", bound: int = 10) -> DataFrame:
    """Visits from ``engine`` (exact text) with more than ``bound`` pages viewed."""
    return (visits(spark, base_dir)
            .where((F.col("search_engine") == F.lit(engine)) & (F.col("web_pages_viewed") > F.lit(bound)))
            .select("age", "web_pages_viewed", "search_engine"))


def visitor_age_udfs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectorised user functions: age group, years left to 100, pages times age."""
    v = visits(spark, base_dir)
    return v.select("age", "web_pages_viewed",
                    udfs.age_group(F.col("age")).alias("age_group"),
                    udfs.years_left(F.col("age")).alias("yrs_left"),
                    udfs.times(F.col("web_pages_viewed"), F.col("age")).alias("pages_x_age"))


#: Tells nulls from empty texts, and keeps quotes and backslashes as they are.
CSV_NULL = "\\N"
CSV_TEXT = {"nullValue": CSV_NULL, "escape": '"'}


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; values are written exactly (no trimming), null as ``CSV_NULL``."""
    (df.write.mode("errorifexists")
     .options(**CSV_TEXT).option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text in ``df`` holds a line break."""
    breaks = [F.col(f.name).rlike("[\r\n]") for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return bool(breaks) and not df.where(reduce(Column.__or__, breaks)).isEmpty()


def read_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a folder written by :func:`export_csv`. Without ``line_breaks`` in its texts, large files are read by several tasks."""
    return (spark.read.options(**CSV_TEXT).option("multiLine", line_breaks).option("header", True).option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def visit_csv_roundtrip(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Export visits as CSV with a header and read them back with inferred types.

    Inference decides the types; a column left all-null (inferred as text) is
    cast back to the source type so the round trip keeps the schema.
    """
    source = visits(spark, base_dir)
    out = out_path or scratch_path(spark, "site_visits_csv")
    export_csv(source, out)
    back = read_csv_inferred(spark, out, has_line_breaks(source))
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in source.schema.fields])


def pages_rule(v: DataFrame) -> DataFrame:
    """Rule-based prediction used to exercise the metrics: 1 when 7 or more pages were viewed."""
    return v.select(F.col("status").alias("label"),
                    F.when(F.col("web_pages_viewed") >= 7, 1).otherwise(0).alias("prediction"))


def status_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_counts(pages_rule(visits(spark, base_dir)))


def status_binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.binary_metrics(metrics.confusion_counts(pages_rule(visits(spark, base_dir))))


def status_multiclass_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted precision of an age-band rule against a pages-viewed band."""
    v = visits(spark, base_dir).where(F.col("age").isNotNull())
    label = F.least(F.lit(2), F.floor(F.col("web_pages_viewed") / 8).cast("int"))
    pred = F.when(F.col("age") < 25, 0).when(F.col("age") < 40, 1).otherwise(2)
    return metrics.multiclass_metrics(v.select(label.alias("label"), pred.alias("prediction")))


_VISIT_COLUMNS = [("country", "string"), ("search_engine", "string"), ("age", "int"),
                  ("repeat_visitor", "int"), ("web_pages_viewed", "int"), ("status", "int")]

VISIT_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS \"column\", '{t}' AS data_type, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM site_visits" for i, (c, t) in enumerate(_VISIT_COLUMNS))

VISIT_DESCRIBE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM site_visits" for c in NUMERIC)

VISIT_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, 'status' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND status IS NOT NULL) AS n, "
    f"corr(status, {x}) AS r FROM site_visits" for x in ("web_pages_viewed", "age"))

VISIT_GROUP_STATS_SQL = r"""
SELECT country, count(*) AS n,
  avg(age) AS avg_age, CAST(sum(age) AS BIGINT) AS sum_age, max(age) AS max_age, min(age) AS min_age,
  avg(web_pages_viewed) AS avg_pages, CAST(sum(web_pages_viewed) AS BIGINT) AS sum_pages,
  max(web_pages_viewed) AS max_pages, min(web_pages_viewed) AS min_pages,
  avg(status) AS avg_status, CAST(sum(status) AS BIGINT) AS sum_status, max(status) AS max_status, min(status) AS min_status
FROM site_visits GROUP BY country
"""

ENGINE_DISTINCT_VALUES_SQL = r"""
SELECT search_engine, (SELECT count(*) FROM (SELECT DISTINCT search_engine FROM site_visits)) AS n_distinct
FROM (SELECT DISTINCT search_engine FROM site_visits)
"""

SEARCH_ENGINE_INDEX_SQL = r"""
SELECT search_engine, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, search_engine) - 1 AS DOUBLE) AS engine_index
FROM site_visits WHERE search_engine IS NOT NULL GROUP BY search_engine
"""

VISIT_ONE_HOT_SQL = r"""
WITH c AS (SELECT country, count(*) AS n,
             row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS i
           FROM site_visits WHERE country IS NOT NULL GROUP BY country),
k AS (SELECT count(*) AS k FROM c)
SELECT country, n, CAST(i AS DOUBLE) AS country_index,
       list_transform(range(k.k - 1), lambda j: CASE WHEN j = i THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM c, k
"""

VISIT_FEATURE_ASSEMBLE_SQL = r"""
WITH v AS (SELECT * FROM site_visits WHERE country IS NOT NULL AND search_engine IS NOT NULL AND age IS NOT NULL),
e AS (SELECT search_engine, row_number() OVER (ORDER BY count(*) DESC, search_engine) - 1 AS i FROM v GROUP BY 1),
c AS (SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS i FROM v GROUP BY 1),
ke AS (SELECT count(*) AS k FROM e), kc AS (SELECT count(*) AS k FROM c)
SELECT list_concat(
         list_transform(range(ke.k - 1), lambda j: CASE WHEN j = e.i THEN 1.0 ELSE 0.0 END::DOUBLE),
         list_transform(range(kc.k - 1), lambda j: CASE WHEN j = c.i THEN 1.0 ELSE 0.0 END::DOUBLE),
         [v.age::DOUBLE, v.repeat_visitor::DOUBLE, v.web_pages_viewed::DOUBLE]) AS features,
       v.status
FROM v JOIN e USING (search_engine) JOIN c USING (country), ke, kc
"""

VISIT_DERIVED_COLUMNS_SQL = r"""
SELECT country, age, age + 10 AS age_after_10_yrs, CAST(age AS DOUBLE) AS age_double, web_pages_viewed,
       'site_visits' AS source FROM site_visits
"""

VISIT_ENGINE_FILTER_SQL = r"""
SELECT age, web_pages_viewed, search_engine FROM site_visits
WHERE search_engine = 'Seekr' AND web_pages_viewed > 10
"""

VISITOR_AGE_UDFS_SQL = r"""
SELECT age, web_pages_viewed, CASE WHEN age IS NULL THEN NULL WHEN age <= 30 THEN 'young' ELSE 'senior' END AS age_group,
       100 - age AS yrs_left, CAST(web_pages_viewed * age AS DOUBLE) AS pages_x_age FROM site_visits
"""

VISIT_CSV_ROUNDTRIP_SQL = "SELECT * FROM site_visits"

STATUS_CONFUSION_MATRIX_SQL = r"""
SELECT count(*) FILTER (WHERE status = 1 AND web_pages_viewed >= 7) AS tp,
       count(*) FILTER (WHERE status = 0 AND web_pages_viewed < 7) AS tn,
       count(*) FILTER (WHERE status = 0 AND web_pages_viewed >= 7) AS fp,
       count(*) FILTER (WHERE status = 1 AND web_pages_viewed < 7) AS fn
FROM site_visits
"""

STATUS_BINARY_METRICS_SQL = r"""
WITH c AS (""" + STATUS_CONFUSION_MATRIX_SQL + r""")
SELECT CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy FROM c
"""

STATUS_MULTICLASS_METRICS_SQL = r"""
WITH r AS (SELECT least(2, web_pages_viewed // 8) AS y,
                  CASE WHEN age < 25 THEN 0 WHEN age < 40 THEN 1 ELSE 2 END AS p
           FROM site_visits WHERE age IS NOT NULL),
cls AS (SELECT y AS c, count(*) AS n_label FROM r GROUP BY y),
prec AS (SELECT p AS c, avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) AS precision FROM r GROUP BY p)
SELECT (SELECT avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) FROM r) AS accuracy,
       sum(n_label * coalesce(precision, 0.0)) / sum(n_label) AS weighted_precision
FROM cls LEFT JOIN prec USING (c)
"""
