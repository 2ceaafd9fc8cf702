"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import rewrite


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type, in either direction;
    repeats, self-links and nulls are harmless. Returns ``(node, root)``,
    one row per node with at least one link to another, the roots included.

    Alternating large-star and small-star steps re-hang neighbours below
    smaller nodes until every component is one star, which takes a
    logarithmic number of rounds. A round only aggregates minima and joins
    them back, so a hub's neighbours are never gathered in one place; its
    edges are written out so that a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = rewrite(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = _signature(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = rewrite(small.union(below).distinct())
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
