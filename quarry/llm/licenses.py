"""Licence scans by canonical digest.

Texts that differ only in case, punctuation, line breaks, copyright lines or
equivalent spellings get the same canonical form. Its digest is looked up
among the digests of known licences: for a document as a whole, and for each
of its lines, as short notices stand between other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.license_texts import LICENSE_DIGESTS, LICENSE_TEXTS
from quarry.session import read_table

#: Words after "copyright" or "(c)" where a licence's own sentence goes on, so that no holder is named.
_NO_HOLDER = ("(notices?|holders?|owners?|ownership|laws?|licen[sc]es?|like|lines?|statements?|interests?|disclaimers?|doctrines?|permissions?|patents?|"
              r"treaty|also|and|are|if|in|is|of|on|or|resulting|those|you must|under|the licen[sc]es?)([^\p{L}\p{N}]|$)")
#: Lines that name who holds the rights; they differ between copies of one licence.
COPYRIGHT_LINE = (r"(?i)^[^\p{L}\p{N}©(]*(((copyright(?![\p{L}\p{N}])|\(c\))[^\p{L}\p{N}©]*(?!" + _NO_HOLDER + r")[\p{L}\p{N}©])|©|"
                  r"all rights reserved([^\p{L}\p{N}]|$))")
#: Spellings taken as the same, after punctuation has become spaces.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("merchantibility", "merchantability"),
             ("http ", "https "), ("copyright owner", "copyright holder"), ("per cent", "percent"), ("whilst", "while")]


def _usual_spelling(plain: Column) -> Column:
    for other, usual in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(usual))
    return plain


def canonical_lines(text: Column) -> Column:
    """A text's lines with letters or digits: ``plain``, the canonical form, and ``holder``, whether it is a copyright line."""
    def canonical(line: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
        return F.struct(_usual_spelling(plain).alias("plain"), F.regexp_like(line, F.lit(COPYRIGHT_LINE)).alias("holder"))

    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), canonical), lambda line: line.plain != "")


def text_digests(lines: Column) -> Column:
    """Digests of a whole text from its canonical lines: without copyright lines and, if it has any, with them.

    The second finds licences that carry a notice of their own, wherever their lines break.
    """
    def digest(of: Column) -> Column:  # spellings once more, for those that a line break divides
        return F.sha2(_usual_spelling(F.array_join(of.plain, " ")), 256)

    others = F.filter(lines, lambda line: ~line.holder)
    return F.when(F.size(others) < F.size(lines), F.array(digest(others), digest(lines))).otherwise(F.array(digest(lines)))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] = LICENSE_TEXTS,
                  digests: list[tuple[str, str]] = LICENSE_DIGESTS) -> DataFrame:
    """``(license_id, digest)`` of the known texts, and of long ones of which only digests are kept."""
    rows = [F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in texts]
    known = spark.range(1).select(F.inline(F.array(*rows)))
    given = F.array(*(F.struct(F.lit(name).alias("license_id"), F.lit(digest).alias("digest")) for name, digest in digests))
    computed = known.select("license_id", F.explode(text_digests(canonical_lines(F.col("text")))).alias("digest"))
    return (computed.union(spark.range(1).select(F.inline(given))) if digests else computed).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license_id, scope)`` for every licence of ``known(license_id, digest)`` found in ``docs(doc_id, text)``.

    ``scope`` is ``text`` if the whole document is the licence, and ``line``
    if one of several lines is. Each is reported once per document row;
    documents without a known licence, empty and null texts give no rows.
    Mark ``known`` for broadcast where its size is bounded.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    whole = F.transform(text_digests(F.col("lines")), lambda d: F.struct(F.lit("text").alias("scope"), d.alias("digest")))
    single = F.transform(F.array_distinct(F.filter("lines", lambda line: ~line.holder).plain),
                         lambda line: F.struct(F.lit("line").alias("scope"), F.sha2(line, 256).alias("digest")))
    digests = F.concat(whole, F.when(F.size(single) > 1, single).otherwise(F.slice(single, 1, 0)))
    found = lines.select("doc_id", F.monotonically_increasing_id().alias("row"), digests.alias("digests")).select(
        "doc_id", "row", F.inline("digests")).join(known, "digest")
    return found.select("doc_id", "row", "license_id", "scope").distinct().drop("row")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences and licence notices in every document."""
    # The built-in list is a constant of this library, so it may be broadcast.
    return scan_licenses(read_table(spark, base_dir, "documents"), F.broadcast(known_digests(spark)))
