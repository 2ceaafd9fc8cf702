"""XML configuration files, landed as lines: one table of their settings."""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.books import config_lines
from quarry.session import materialize, scratch_path


def _text(parent: ElementTree.Element, tag: str) -> str | None:
    child = parent.find(tag)
    return ("".join(child.itertext()).strip() or None) if child is not None else None


def file_settings(xml: str) -> list[dict] | None:
    """Names and values of a file's properties, the last definition of each name; None if it is not well-formed."""
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None
    found = {_text(p, "name"): _text(p, "value") for p in root.iter("property")}
    return [{"name": n, "value": v} for n, v in found.items() if n is not None]


def property_table(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """``(file_name, name, value, n_values)`` from ``lines(file_name, line_no, line)``.

    ``n_values`` counts the different values of a name over all files, a
    missing value being one of them. Files that are not well-formed go to
    ``quarantine_path`` as ``(file_name, xml)``. A file is parsed as a whole.
    """
    @F.pandas_udf("array<struct<name:string,value:string>>")
    def settings_of(files: pd.Series) -> pd.Series:
        return files.map(file_settings)

    in_order = F.sort_array(F.collect_list(F.struct("line_no", F.coalesce("line", F.lit("")).alias("line"))))
    files = lines.groupBy("file_name").agg(F.array_join(F.transform(in_order, lambda x: x.line), "\n").alias("xml"))
    parsed = materialize(files.withColumn("settings", settings_of("xml"))
                         .withColumn("xml", F.when(F.col("settings").isNull(), F.col("xml"))))
    parsed.where("settings is null").select("file_name", "xml").write.mode("errorifexists").parquet(quarantine_path)
    settings = parsed.select("file_name", F.inline("settings"))
    per_name = settings.groupBy("name").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("bigint"))).alias("n_values"))
    return settings.join(materialize(per_name), "name").select("file_name", "name", "value", "n_values")


def config_property_table(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every setting of the landed configuration files, and how many values it has among them."""
    return property_table(config_lines(spark, base_dir), quarantine_path or scratch_path(spark, "config_quarantine"))
