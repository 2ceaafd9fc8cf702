"""Joins with a table of keys that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import rewrite

#: Keys with more than one in this many rows are common; there cannot be more of them than this.
COMMON = 1000


def join_keys(rows: DataFrame, table: DataFrame, keys: list[str], n: str) -> DataFrame:
    """The inner join of ``rows`` with ``table``, which has one row per key and its number of rows ``n``.

    At most ``COMMON`` keys are common. They are broadcast, so their rows stay
    apart; all others are joined as usual.
    """
    table = rewrite(table)
    extra = [c for c in table.columns if c not in keys]
    many = F.col(n) > F.greatest(table.agg(F.sum(n) / COMMON).scalar(), F.lit(1))
    common = table.where(many).select(*keys, F.struct(*extra).alias("_common"))
    # Rows of common keys are dealt out by what they hold, to where no key meets them.
    place = F.when(F.col("_common").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) + 1)
    spread = rows.join(F.broadcast(common), keys, "left").withColumn("_place", place)
    rest = table.where(~many).select(*keys, F.lit(0).cast("bigint").alias("_place"), F.struct(*extra).alias("_rest"))
    found = spread.join(rest, [*keys, "_place"], "left").withColumn("_found", F.coalesce("_common", "_rest")).where("_found is not null")
    return found.select(*rows.columns, *(F.col(f"_found.{c}").alias(c) for c in extra))
