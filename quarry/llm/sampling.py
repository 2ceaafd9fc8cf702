"""Bounded samples that do not depend on how rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows: those whose ``doc_id`` hashes lowest.

    Only hashes are sorted; whole rows are read once more and filtered.
    """
    order = F.xxhash64("doc_id")
    last = rows.select(order.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    return rows.where(order <= F.lit(last)).limit(size)
