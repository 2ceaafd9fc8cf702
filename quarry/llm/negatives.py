"""Hard negatives for contrastive training, found by scanning vectors dimension by dimension.

Vectors are kept in blocks, a column per dimension. For an anchor, the
dimensions are read in the order of the anchor's largest components first.
After every few of them, each candidate's score lies between what it has so
far plus the least and plus the most that the remaining dimensions can add;
candidates that cannot reach the wanted range of scores are struck out, and
the rest are read on until their scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Vectors and anchors in a block, on average; a pair of blocks is one piece of work.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 256
#: Dimensions read between two looks at the bounds.
STEP = 8


def usable_vectors(rows: DataFrame, scale: float = 1.0) -> DataFrame:
    """``(vec_id, label, v)``: every vector as whole numbers, ``floor(scale * x)`` per component.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, are left out. Of rows that share an id, the one with the
    smallest label and vector counts.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("bigint"))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    first = F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("v"))).alias("r")
    return kept.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(first).select("vec_id", "r.label", "r.v")


def scan(columns: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray, rows: np.ndarray,
         windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that may be among the ``k`` best within one of ``windows``, with their exact scores.

    ``columns[d]`` holds dimension ``d`` of a block, ``low[d]`` and ``high[d]``
    its extremes; ``windows`` lists the lowest and highest score of each range.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([query * low, query * high])[:, order]
    least_left, most_left = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
    score = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        for d in order[start:start + STEP]:
            score += query[d] * columns[d][rows]
        done = min(start + STEP, len(order))
        least, most = score + least_left[done], score + most_left[done]
        keep = np.zeros(len(rows), bool)
        for floor, ceiling in windows:
            certain = least[(least >= floor) & (most <= ceiling)]
            if len(certain) >= k:
                floor = np.partition(certain, -k)[-k]
            keep |= (most >= floor) & (least <= ceiling)
        rows, score = rows[keep], score[keep]
    return rows, score


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows packed into numbered arrays of about ``size`` by the hash of their ids, and the number of arrays."""
    parts = -(-vectors.count() // size) or 1
    packed = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("block")).agg(
        F.collect_list(F.struct(*vectors.columns)).alias(name))
    return materialize(packed), parts


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per dimension; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[place, np.repeat(np.arange(len(sizes)), sizes)] = vectors.flatten().to_numpy()
    return out


def _searches(k: int, negatives: bool, share: tuple[int, int]):
    """Task function over pairs of an anchor block and a vector block: the best candidates of each anchor in the block."""
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.column("vectors")[i].values
                ids, labels = (block.field(f).to_numpy() for f in ("vec_id", "label"))
                columns = _matrix(block.field("v"))
                low, high = columns.min(1), columns.max(1)
                for anchor in batch.column("anchors")[i].as_py():
                    query = np.zeros(len(columns), np.int64)
                    shared = min(len(columns), len(anchor["v"]))
                    query[:shared] = anchor["v"][:shared]
                    same = labels == anchor["label"]
                    if not negatives:
                        ranges = [(None, None, np.iinfo(np.int64).min, np.iinfo(np.int64).max)]
                        rows = np.flatnonzero(same & (ids != anchor["vec_id"]))
                    else:
                        ranges = [(p["vec_id"], p["score"], -(-p["score"] * share[0] // share[1]), p["score"])
                                  for p in anchor["positives"]]
                        rows = np.flatnonzero(~same)
                    rows, scores = scan(columns, low, high, query, rows, np.array([r[2:] for r in ranges]), k)
                    for positive, positive_score, floor, ceiling in ranges:
                        inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
                        inside = inside[best(ids[rows[inside]], scores[inside], k)]
                        if n := len(inside):
                            yield pa.RecordBatch.from_arrays([
                                pa.array([anchor["vec_id"]] * n, pa.int64()), pa.array([positive] * n, pa.int64()),
                                pa.array([positive_score] * n, pa.int64()), pa.array(ids[rows[inside]]),
                                pa.array(scores[inside])], names=names)
    return search


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 5,
                   share: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors(vec_id, label, v)`` comes from :func:`usable_vectors` and
    ``anchors`` is a part of its rows. An anchor's positives are the
    ``n_positives`` other rows of its label with the highest inner product.
    For each, the result lists the ``n_negatives`` best rows of other labels
    that score at most as much as the positive and at least
    ``share[0] / share[1]`` of it; equal scores go by smaller id.

    All anchors meet all vectors, block by block, so memory is bounded by two
    blocks and copies of one vector need no special care. Anchors without
    positives, and positives whose range is empty (a negative score always
    is), have no rows; empty tables give none. Shorter vectors count as if
    filled up with zeros.
    """
    vectors = materialize(vectors)
    blocks = _blocks(vectors, BLOCK_ROWS, "vectors")[0].select("vectors")

    def searched(asked: DataFrame, negatives: bool) -> DataFrame:
        packed, parts = _blocks(asked, BLOCK_ANCHORS, "anchors")
        task = _searches(n_negatives if negatives else n_positives, negatives, share)
        pairs = blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
        return pairs.join(packed, "block").mapInArrow(task, FOUND)

    anchors = materialize(anchors.select("vec_id", "label", "v"))
    positives = _ranked(searched(anchors, False), ["anchor_id"], n_positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = searched(anchors.join(positives, "vec_id"), True)
    return _ranked(found, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
