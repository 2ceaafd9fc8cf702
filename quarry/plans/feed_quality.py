"""Quality of delivered raw files, over the feeds of all line jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.members import validate_member_lines
from quarry.plans.purchases import purchase_fields
from quarry.plans.staff import parse_staff
from quarry.plans.views import view_records
from quarry.plans.weather import validate_weather_lines
from quarry.session import read_table


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and file: lines, lines that the feed's own job accepts, and lines that repeat an earlier one."""
    accepted = F.col("reason").isNull()
    feeds = [("views", "view_lines", view_records, accepted),
             ("weather", "weather_lines", validate_weather_lines, accepted),
             ("purchases", "purchase_lines", purchase_fields, F.col("usable")),
             ("friends", "friend_lines", validate_member_lines, accepted),
             ("staff", "staff_file_lines", lambda lines: parse_staff(lines, "file_name"), accepted)]
    lines = reduce(DataFrame.union, (
        parse(read_table(spark, base_dir, table)).select(F.lit(feed).alias("feed"), "file_name", "line", valid.alias("valid"))
        for feed, table, parse, valid in feeds))
    different = lines.groupBy("feed", "file_name", "line", "valid").agg(F.count("*").alias("n"))
    return different.groupBy("feed", "file_name").agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).alias("n_valid"),
        F.sum(F.col("n") - 1).alias("n_repeated"))


FEED_QUALITY_REPORT_SQL = r"""
WITH lines AS (
  SELECT 'views' AS feed, file_name, line, coalesce(len(f) = 4 AND regexp_matches(f[1], '^[0-9]+$')
         AND regexp_matches(f[3], '^[0-9]+$') AND regexp_matches(f[4], '^[0-9]+$'), false) AS valid
  FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS f FROM view_lines)
  UNION ALL
  SELECT 'weather', file_name, line, coalesce(len(s) >= 4 AND s[1] <> '' AND regexp_matches(s[2], '^[0-9]{8}$')
         AND try_strptime(s[2], '%Y%m%d') IS NOT NULL AND regexp_matches(s[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), false)
  FROM (SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS s FROM weather_lines)
  UNION ALL
  SELECT 'purchases', file_name, line, coalesce(len(s) = 3 AND regexp_matches(s[1], '^-?[0-9]+$')
         AND regexp_matches(s[2], '^-?[0-9]+$') AND regexp_matches(s[3], '^-?[0-9]+(\.[0-9]+)?$'), false)
  FROM (SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS s FROM purchase_lines)
  UNION ALL
  SELECT 'friends', file_name, line, coalesce(len(s) = 4 AND regexp_matches(s[1], '^-?[0-9]+$') AND s[2] <> ''
         AND regexp_matches(s[3], '^-?[0-9]+$') AND regexp_matches(s[4], '^-?[0-9]+$'), false)
  FROM (SELECT *, list_transform(string_split(line, ','), lambda x: trim(x)) AS s FROM friend_lines)
  UNION ALL
  SELECT 'staff', file_name, line, regexp_matches(trim(string_split(line, ',')[1], ' ' || chr(9) || chr(13)), '^-?[0-9]+$')
  FROM staff_file_lines)
SELECT feed, file_name, count(*) AS n_lines, count(*) FILTER (valid) AS n_valid, count(*) - count(DISTINCT line) AS n_repeated
FROM lines GROUP BY feed, file_name
"""
