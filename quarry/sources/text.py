"""Text-folder sinks and sources.

Results are written the way a Hadoop-style job would: a folder of part
files, failing by default when the folder already exists.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import file_url


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-string-column frame as plain text part files."""
    if len(lines.columns) != 1:
        raise ValueError("write_lines expects exactly one string column")
    lines.write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write every column as text joined by ``sep`` (no header, no quoting)."""
    joined = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(joined.alias("value")).write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Read a folder written by :func:`write_delimited` back under a declared schema."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "\u0000").csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path``: ``(file_name, line)``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))


def _name_filter(patterns: list[str]) -> str:
    """One glob for file names that match any of ``patterns``, in which only ``*`` is special."""
    plain = ["".join("\\" + c if c in "\\{}[]?,^" else c for c in p) for p in patterns]
    return "{" + ",".join(plain) + "}"


def numbered_lines(spark: SparkSession, folder: str, patterns: list[str]) -> DataFrame:
    """``(file_name, line_no, line)`` of the text files at any depth below ``folder`` whose name matches a pattern.

    ``*`` in a pattern stands for any run of characters; case matters. Lines
    end at a line feed only and count from 1; ``file_name`` is the path below
    ``folder``. Large files are read by several tasks: lines are numbered within
    each task's piece, and moved up by the lines of the pieces before it. Files
    must not change meanwhile. Names that begin with ``_`` or ``.`` are never read.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", _name_filter(patterns)).option("lineSep", "\n")
    place = F.monotonically_increasing_id()  # grows with the lines of a piece
    lines = reader.text(folder).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                                       place.alias("place"), F.col("value").alias("line"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("path", "start").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    pieces = pieces.select("path", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    root = unquote(file_url(spark, folder)).rstrip("/") + "/"
    address = F.regexp_replace(F.replace("path", F.lit("+"), F.lit("%2B")), "^file:/+", "file:///")
    name = F.substring(F.url_decode(address), len(root) + 1, 1 << 30)
    return lines.join(pieces, ["path", "start"]).select(name.alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "line")


def land_folder(spark: SparkSession, folder: str, patterns: list[str], target: str) -> DataFrame:
    """Write the lines of the matching text files (see :func:`numbered_lines`) to the new table ``target`` and read it."""
    lines = numbered_lines(spark, folder, patterns)
    lines.write.parquet(target)
    return spark.read.schema(lines.schema).parquet(target)
