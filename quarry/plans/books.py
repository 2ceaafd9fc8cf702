"""Landed text files: books (``books/...``) and XML configuration (``conf/...``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import unicode_words
from quarry.session import read_table, scratch_path
from quarry.sources.text import read_delimited, write_delimited

#: Property names in Hadoop configuration files.
CONFIG_PATTERN = r"dfs[a-z.]+"


def book_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    # startswith is pushed into the Parquet scan as a StringStartsWith filter.
    return read_table(spark, base_dir, "text_lines").where(F.col("file_name").startswith("books/"))


def config_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines").where(F.col("file_name").startswith("conf/"))


def word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, n)`` over lower-cased Unicode words of every line (partial counts per partition)."""
    return (lines.select(F.explode(unicode_words(F.col(column))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def book_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each word across all books, least frequent first, ties by word."""
    return word_counts(book_lines(spark, base_dir)).orderBy("n", "word")


def pattern_counts(lines: DataFrame, pattern: str = CONFIG_PATTERN, column: str = "line") -> DataFrame:
    """``(match, n)``: every non-overlapping leftmost-longest match, counted per match."""
    return (lines.select(F.explode(F.regexp_extract_all(F.col(column), F.lit(pattern), 0)).alias("match"))
            .groupBy("match").agg(F.count(F.lit(1)).alias("n")))


def config_pattern_count(spark: SparkSession, base_dir: str, pattern: str = CONFIG_PATTERN,
                         out_path: str | None = None) -> DataFrame:
    """Distinct matches of ``pattern`` in configuration files, most frequent first.

    The result is written as a text folder (``match<TAB>n``) and read back.
    """
    out = out_path or scratch_path(spark, "config_pattern_count")
    counts = pattern_counts(config_lines(spark, base_dir), pattern).orderBy(F.desc("n"), "match")
    write_delimited(counts, out, sep="\t")
    return read_delimited(spark, out, "match string, n bigint").orderBy(F.desc("n"), "match")


def word_pairs(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, next_word, n)``: how often one word directly follows another within a line.

    Each line yields one pair per adjacent word position, so the work is
    linear in the text; pairs are counted with partial aggregation.
    """
    words = unicode_words(F.col(column))
    pairs = F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))).alias("word"),
                         F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next_word"))
    return (lines.select(F.explode(pairs).alias("p"))
            .select("p.word", "p.next_word")
            .groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n")))


def book_text_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word relations in the books: counts of adjacent word pairs, most frequent first.

    Together with :func:`book_word_count` (single-word frequencies) these are
    the two text-mining passes over landed books.
    """
    return word_pairs(book_lines(spark, base_dir)).orderBy(F.desc("n"), "word", "next_word")


BOOK_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]+')) AS word
      FROM text_lines WHERE starts_with(file_name, 'books/'))
GROUP BY word ORDER BY n, word
"""

CONFIG_PATTERN_COUNT_SQL = r"""
SELECT m AS match, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, 'dfs[a-z.]+')) AS m
      FROM text_lines WHERE starts_with(file_name, 'conf/'))
GROUP BY m ORDER BY n DESC, match
"""

BOOK_TEXT_MINING_SQL = r"""
WITH w AS (SELECT regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]+') AS ws
           FROM text_lines WHERE starts_with(file_name, 'books/')),
p AS (SELECT ws[i] AS word, ws[i + 1] AS next_word
      FROM w, range(1, len(ws)) t(i))
SELECT word, next_word, count(*) AS n FROM p GROUP BY 1, 2 ORDER BY n DESC, word, next_word
"""
