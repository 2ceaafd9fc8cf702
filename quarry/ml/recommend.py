"""Explicit-feedback matrix factorisation (ALS) and top-k recommendations of
items a user has never rated."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.encode import numbered
from quarry.session import materialize


def number_ids(ratings: DataFrame, column: str) -> DataFrame:
    """``(column, <column>_no)``: every id with an integer of its own, as ALS takes 32-bit numbers only.

    Numbers follow the ids' order.
    """
    ids = ratings.select(column).where(F.col(column).isNotNull()).distinct()
    return materialize(numbered(ids, [F.col(column)], f"{column}_no").withColumn(f"{column}_no", F.col(f"{column}_no").cast("int")))


def fit_als(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 10, max_iter: int = 10,
            reg: float = 0.01, seed: int = 42) -> ALSModel:
    """Non-negative factors; test pairs with an unknown user or item are dropped when scoring.

    ``user`` and ``item`` hold 32-bit numbers (see :func:`number_ids`).
    """
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter, regParam=reg,
              nonnegative=True, coldStartStrategy="drop", seed=seed, implicitPrefs=False,
              checkpointInterval=5)
    return als.fit(ratings)


#: Items that are searched in one pass over the users, which is also the most that a task is sent.
ITEMS_AT_A_TIME = 1 << 16
#: Items scored between two looks at who can stop.
STEP = 512


def _ordered_key(scores: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Whole numbers that sort like the score (float32), then like the smaller item."""
    bits = np.ascontiguousarray(scores, np.float32).view(np.int32)
    return ((bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32) + (0x7FFFFFFF - items)


def _key_score(keys: np.ndarray) -> np.ndarray:
    bits = (keys >> 32).astype(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).view(np.float32)


def best_unseen(factors: np.ndarray, seen: list[np.ndarray], items: np.ndarray, item_factors: np.ndarray, best: np.ndarray,
                after: float, sought: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best items per user, carried on from ``best``, among ``items`` in order of falling length of their factors.

    ``best`` and the result hold :func:`_ordered_key` values. A user stops as
    soon as the product of both lengths, which no score exceeds, is below the
    last of the user's best. Also returns who could still gain from items no
    longer than ``after``, and the number of items scored per user.

    ``sought`` holds the score of the one item whose place a user's list is
    wanted for, or NaN. Such a user also stops once the list is full of better
    items, or no other item can be as good.
    """
    k = best.shape[1]
    lengths = np.append(np.linalg.norm(item_factors, axis=1), after) * (1 + 1e-6)
    reach, scored = np.linalg.norm(factors, axis=1), np.zeros(len(factors), np.int64)
    order = np.argsort(items)
    owner = np.repeat(np.arange(len(seen)), [len(s) for s in seen])
    known = np.concatenate([*seen, np.empty(0, np.int64)]).astype(np.int64)
    place = np.minimum(np.searchsorted(items, known, sorter=order), len(items) - 1)
    owner, place = owner[items[order[place]] == known], order[place][items[order[place]] == known]
    sought = np.full(len(factors), np.nan) if sought is None else sought
    # Scores are rounded, so equal ones may differ a little.
    low, high = (np.where(np.isnan(sought), free, sought * (1 + margin)) for free, margin in ((-np.inf, -1e-6), (np.inf, 1e-6)))
    low, high = np.minimum(low, high), np.maximum(low, high)

    def can_gain(length: float) -> np.ndarray:
        last = _key_score(best[:, 0])
        return (reach * length >= np.maximum(last, low)) & (last <= high)

    active = np.arange(len(factors))
    for start in range(0, len(items), STEP):
        active = np.flatnonzero(can_gain(lengths[start]))
        if not len(active):
            break
        part = slice(start, start + STEP)
        keys = _ordered_key(factors[active] @ item_factors[part].T, items[part])
        row = np.full(len(factors), -1)
        row[active] = np.arange(len(active))
        hidden = (place >= start) & (place < start + STEP) & (row[owner] >= 0)
        keys[row[owner[hidden]], place[hidden] - start] = NOTHING
        best[active] = np.partition(np.hstack([best[active], keys]), -k, axis=1)[:, -k:]
        best[active] = np.sort(best[active], axis=1)
        scored[active] += keys.shape[1]
    return best, can_gain(lengths[-1]), scored


#: The key of a missing item, below any other.
NOTHING = np.int64(-0x7F800001 << 32)

def search_unseen(model: ALSModel, seen: DataFrame, user: str, item: str, k: int, users: DataFrame | None = None,
                  at_a_time: int = ITEMS_AT_A_TIME, sought: DataFrame | None = None) -> DataFrame:
    """``(user, best, n_scored)``: each user's best items not in ``seen`` as sortable keys, and how many were scored.

    Items are searched by the length of their factors, longest first, so most
    users stop long before the end. A task is sent at most ``at_a_time`` items;
    users who could gain from shorter ones go on in another pass. For ``sought``
    see :func:`recommend_unseen`.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    items = numbered(model.itemFactors.withColumn("length", length), [F.desc("length"), F.col("id")], "place")
    n_items = items.count()
    known = seen.select(user, item).distinct().groupBy(user).agg(F.collect_list(item).alias("seen"))
    pending = model.userFactors.withColumnRenamed("id", user)
    if users is not None:
        pending = pending.join(users.select(user).distinct(), user, "left_semi")
    if sought is None:
        pending = pending.withColumn("sought", F.lit(None).cast("double"))
    else:
        products = F.zip_with("features", "item_features", lambda a, b: a.cast("double") * b.cast("double"))
        targets = sought.join(model.itemFactors.select(F.col("id").alias(item), F.col("features").alias("item_features")), item, "left")
        # An item that the model does not know is in no list, so there is nothing to search for.
        score = F.coalesce(F.aggregate(products, F.lit(0.0), lambda a, x: a + x), F.lit(float("inf")))
        pending = pending.join(targets, user).select(user, "features", score.alias("sought"))
    pending = pending.join(known, user, "left").select(
        user, "features", "sought", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"),
        F.array_repeat(F.lit(int(NOTHING)), k).alias("best"), F.lit(True).alias("open"), F.lit(0).cast("bigint").alias("n_scored"))
    parts = [pending.where(F.lit(n_items == 0))]
    for start in range(0, n_items, at_a_time):
        block = items.where((F.col("place") >= start) & (F.col("place") <= start + at_a_time)).orderBy("place").collect()
        after = block[at_a_time].length if len(block) > at_a_time else -1.0
        ids = np.array([r.id for r in block[:at_a_time]], np.int64)
        factors = np.array([r.features for r in block[:at_a_time]], np.float64)

        def search(batches: Iterator[pa.RecordBatch], ids=ids, factors=factors, after=after) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = np.stack(batch.column("features").to_numpy(zero_copy_only=False)).astype(np.float64)
                    lists = batch.column("seen").to_numpy(zero_copy_only=False)
                    best = np.stack(batch.column("best").to_numpy(zero_copy_only=False))
                    best, still_open, scored = best_unseen(own, list(lists), ids, factors, best, after,
                                                           batch.column("sought").to_numpy(zero_copy_only=False).astype(np.float64))
                    columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {
                        "best": pa.array(list(best), pa.list_(pa.int64())), "open": pa.array(still_open & (after >= 0)),
                        "n_scored": pa.array(batch.column("n_scored").to_numpy() + scored)}
                    yield pa.RecordBatch.from_pydict(columns)

        found = materialize(pending.mapInArrow(search, pending.schema))
        parts.append(found.where("not open"))
        pending = found.where("open")
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, parts).select(user, "best", "n_scored")


def recommend_unseen(model: ALSModel, seen: DataFrame, user: str, item: str, k: int, users: DataFrame | None = None,
                     at_a_time: int = ITEMS_AT_A_TIME, sought: DataFrame | None = None) -> DataFrame:
    """``(user, rank, item, score)``: each user's ``k`` best items among those not in ``seen``, equal scores by item.

    ``users(user)`` chooses whom to recommend to, by default everyone in the
    model. The result is exact, though few pairs are scored (see
    :func:`search_unseen`).

    With ``sought(user, item)``, one item for each user, only these users are
    searched for, and only until it is certain which place their item has or
    that it has none. Items below it may be wrong then, and so may all items of
    a list without it.
    """
    @F.arrow_udf("float")
    def score(keys: pa.Array) -> pa.Array:
        return pa.array(_key_score(keys.to_numpy()))

    found = search_unseen(model, seen, user, item, k, users, at_a_time, sought)
    ranked = found.select(user, F.posexplode(F.reverse("best")).alias("at", "key")).where(F.col("key") > int(NOTHING))
    low = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))
    return ranked.select(user, (F.col("at") + 1).alias("rank"), (F.lit(0x7FFFFFFF) - low).cast("int").alias(item), score("key").alias("score"))
