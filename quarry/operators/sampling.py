"""Repeatable pseudo-random choices keyed by row identity.

A key's bucket depends only on the seed and the key, never on partitioning
or on the run, so re-deliveries of a row land on the same side of a split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bucket(key: Column, seed: int, buckets: int = 100) -> Column:
    """0..buckets-1 from the first 8 hex digits of ``md5('<seed>:<key>')``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def key_rank(key: Column, seed: int) -> Column:
    """A 60-bit pseudo-random number per key, for uniform sampling without replacement."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def split_side(key: Column, train_share: float = 0.75, seed: int = 42) -> Column:
    """'train' for the first ``train_share`` of the 100 buckets, else 'test'."""
    return F.when(key_bucket(key, seed) < F.lit(int(round(train_share * 100))), "train").otherwise("test")


def sample_by_key(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows with distinct keys, each key equally likely; repeatable per seed.

    The ``n`` keys with the smallest hash are chosen from the distinct keys
    (a hash aggregate and a per-partition top-n), then the matching rows are
    fetched with a semi-join against those ``n`` keys and one row per key
    is kept - only rows of chosen keys are ever de-duplicated.
    """
    chosen = (df.select(key).distinct().withColumn("_r", key_rank(F.col(key), seed))
              .orderBy("_r", key).limit(n).select(key))
    return df.join(F.broadcast(chosen), key, "left_semi").dropDuplicates([key])
