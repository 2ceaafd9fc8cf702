"""Social-network member lines (``id,name,age,num_friends``, headerless CSV).

* ``friends_mean_by_age`` - mean friend count per age over usable lines.
* ``friend_lines_validate`` - typed member rows, invalid lines quarantined.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import SIGNED_INT, int_or_null, piece, split_trimmed
from quarry.session import materialize, read_table, scratch_path
from quarry.sources.checked import Checked, split_checked

log = logging.getLogger(__name__)


def member_fields(lines: DataFrame) -> DataFrame:
    """Typed fields of each line; a field is null when its piece is not a usable integer.

    ``n_pieces`` is the number of comma-separated pieces (quotes not honoured).
    """
    pieces = split_trimmed(F.col("line"), ",")
    return lines.select(
        "file_name", "line",
        F.size(pieces).alias("n_pieces"),
        int_or_null(piece(pieces, 1), SIGNED_INT, "bigint").alias("id"),
        piece(pieces, 2).alias("name"),
        int_or_null(piece(pieces, 3), SIGNED_INT, "int").alias("age"),
        int_or_null(piece(pieces, 4), SIGNED_INT, "int").alias("num_friends"),
    )


def mean_friends_by_age(lines: DataFrame) -> DataFrame:
    """``(age, mean_friends, n_lines)`` per age; one extra row with null age counts skipped lines.

    Usable lines split into exactly four pieces whose third and fourth are
    integers. Aggregation is partial per partition, so an age holding a third
    of all lines costs no more than any other.
    """
    f = member_fields(lines)
    usable = (F.col("n_pieces") == 4) & F.col("age").isNotNull() & F.col("num_friends").isNotNull()
    return (f.select(F.when(usable, F.col("age")).alias("age"),
                     F.when(usable, F.col("num_friends").cast("bigint")).alias("friends"))
            .groupBy("age")
            .agg(F.avg("friends").alias("mean_friends"), F.count(F.lit(1)).alias("n_lines")))


def friends_mean_by_age(spark: SparkSession, base_dir: str, report: dict | None = None) -> DataFrame:
    """Average number of friends per member age, ascending by age.

    The number of skipped lines is logged and, when ``report`` is given,
    stored under ``report['skipped_lines']``.
    """
    by_age = materialize(mean_friends_by_age(read_table(spark, base_dir, "friend_lines")))
    skipped = by_age.where(F.col("age").isNull()).select("n_lines").collect()
    n_skipped = skipped[0][0] if skipped else 0
    log.info("friends_mean_by_age: skipped %d lines", n_skipped)
    if report is not None:
        report["skipped_lines"] = n_skipped
    return by_age.where(F.col("age").isNotNull()).select("age", "mean_friends").orderBy("age")


FRIENDS_MEAN_BY_AGE_SQL = r"""
WITH p AS (SELECT string_split(line, ',') AS s FROM friend_lines),
q AS (SELECT trim(s[3]) AS a, trim(s[4]) AS f FROM p WHERE len(s) = 4)
SELECT CAST(a AS INTEGER) AS age, avg(CAST(f AS BIGINT)) AS mean_friends
FROM q WHERE regexp_matches(a, '^-?[0-9]+$') AND regexp_matches(f, '^-?[0-9]+$')
GROUP BY 1 ORDER BY 1
"""


def validate_member_lines(lines: DataFrame) -> DataFrame:
    """Member lines with typed fields and a ``reason`` (null when the line is valid)."""
    f = member_fields(lines)
    reason = (F.when(F.col("n_pieces") != 4, F.format_string("expected 4 fields, got %d", F.col("n_pieces")))
              .when(F.col("id").isNull(), F.lit("id is not an integer"))
              .when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("empty name"))
              .when(F.col("age").isNull(), F.lit("age is not an integer"))
              .when(F.col("num_friends").isNull(), F.lit("num_friends is not an integer")))
    return f.withColumn("reason", reason)


def check_member_lines(lines: DataFrame, quarantine_path: str, strict: bool = False) -> Checked:
    """Quarantine invalid member lines under ``quarantine_path``; valid typed rows stay lazy."""
    return split_checked(validate_member_lines(lines), "reason", quarantine_path,
                         ["file_name", "id", "name", "age", "num_friends"],
                         ["file_name", "line", "reason"], strict=strict)


def friend_lines_validate(spark: SparkSession, base_dir: str, quarantine_path: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Typed member rows under the declared schema; invalid lines go to quarantine.

    With ``strict`` the quarantine step fails on the first invalid line.
    """
    checked = check_member_lines(read_table(spark, base_dir, "friend_lines"),
                                 quarantine_path or scratch_path(spark, "friend_quarantine"), strict=strict)
    return checked.valid


FRIEND_LINES_VALIDATE_SQL = r"""
WITH p AS (SELECT file_name, string_split(line, ',') AS s FROM friend_lines)
SELECT file_name, CAST(trim(s[1]) AS BIGINT) AS id, trim(s[2]) AS name,
       CAST(trim(s[3]) AS INTEGER) AS age, CAST(trim(s[4]) AS INTEGER) AS num_friends
FROM p
WHERE len(s) = 4 AND regexp_matches(trim(s[1]), '^-?[0-9]+$') AND trim(s[2]) <> ''
  AND regexp_matches(trim(s[3]), '^-?[0-9]+$') AND regexp_matches(trim(s[4]), '^-?[0-9]+$')
"""
