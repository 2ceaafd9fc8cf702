"""Mixing a corpus to target weights by iterative proportional fitting.

Token weights are raked: each dimension in turn (source, language, topic) is
scaled to its target shares until all hold at once. A document's expected
number of copies follows from its cell's weight, and a hash of its id decides
the rest, so a repeated run draws the same sample.
"""

from __future__ import annotations

import logging
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import space_words
from quarry.session import materialize, read_table, rewrite

DIMENSIONS = ("source", "lang", "topic")
#: Targets are the natural token shares to these powers: below 1, small sources and languages gain.
FLATTEN = {"source": 0.7, "lang": 0.7, "topic": 0.7}
#: Tokens in the sample, as a share of the corpus.
BUDGET = 0.5
TOLERANCE = 0.005
#: Raking gives up when its error has not fallen by a hundredth in so many sweeps.
PATIENCE = 10
#: Cell tables of at most this many rows are raked in memory and broadcast; larger ones are joined by key.
BROADCAST_CELLS = 10_000

TOPICS = 8
WORD_BUCKETS = 64


def _word_profile(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and their log frequencies by hash bucket at unit length."""
    words = space_words(text)
    counts = np.log1p(np.bincount(np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS, minlength=WORD_BUCKETS))
    return len(words), counts / max(float(np.linalg.norm(counts)), 1e-9)


def with_topics(docs: DataFrame, topics: int = TOPICS, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``topic`` (0 to ``topics`` - 1) and ``n_tokens`` (its words).

    Topics are k-means clusters of all documents' word profiles, each taken
    relative to its language's average so that they do not merely repeat the
    language. Profiles are written once, with the other columns; the text is
    among these only if ``keep_text`` is set.
    """
    @F.arrow_udf("struct<x:array<float>,n_tokens:bigint>")
    def profile(texts: pa.Array) -> pa.Array:
        found = [_word_profile(t.as_py()) for t in texts]
        return pa.array([{"x": x.astype(np.float32), "n_tokens": n} for n, x in found], pa.struct([("x", pa.list_(pa.float32())), ("n_tokens", pa.int64())]))

    once = profile.asNondeterministic()  # else each field would compute it anew
    others = [c for c in docs.columns if c not in ("topic", "n_tokens") and (keep_text or c != "text")]
    profiles = rewrite(docs.select(*others, F.col("lang").cast("string").alias("_lang"), once(F.col("text").cast("binary")).alias("_t")))
    average = rewrite(profiles.groupBy(F.col("_lang").alias("_of")).agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col("_t.x").cast("array<double>")))).alias("_mean")))
    relative = F.zip_with(F.col("_t.x").cast("array<double>"), "_mean", lambda x, mean: x - mean)
    points = profiles.join(average, F.col("_lang").eqNullSafe(F.col("_of"))).withColumn("_x", array_to_vector(relative))
    point = F.xxhash64(F.transform(relative, lambda v: F.round(v, 6) + 0.0))  # the sum makes -0.0 equal to 0.0
    distinct = sorted(r[0] for r in points.select(point).distinct().limit(topics + 1).collect())
    if len(distinct) <= topics:  # each is a topic of its own
        number = F.array_position(F.array(*map(F.lit, distinct)), point) - 1 if distinct else F.lit(0)
        return points.select(*others, number.cast("int").alias("topic"), "_t.n_tokens")
    model = KMeans(k=topics, seed=1, maxIter=20, featuresCol="_x", predictionCol="_topic").fit(points.select("_x"))
    return model.transform(points).select(*others, F.col("_topic").alias("topic"), "_t.n_tokens")


def _key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def flattened_targets(cells: DataFrame, name: str, power: float) -> DataFrame:
    """``(name, target)``: the tokens of a dimension's values to a power, as relative shares."""
    return cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def _settled(errors: list[float], tolerance: float) -> bool:
    """Whether the last sweep's error is within the tolerance, or errors have stopped falling."""
    return errors[-1] <= tolerance or (len(errors) > PATIENCE and min(errors[-PATIENCE:]) > 0.99 * min(errors[:-PATIENCE]))


def _rake_in_memory(cells: pa.Table, names: list[str], tolerance: float) -> tuple[pa.Table, list[float]]:
    """``cells`` with their final ``weight``, and each sweep's error."""
    tokens, weight = cells["tokens"].to_numpy().astype(float), np.ones(len(cells))
    groups = {n: np.unique(cells[n].to_numpy(), return_inverse=True)[1] for n in names}
    goals = {n: cells[f"goal_{n}"].to_numpy() for n in names}
    errors: list[float] = []
    while not errors or not _settled(errors, tolerance):
        worst = 0.0
        for n in names:
            now = np.bincount(groups[n], tokens * weight)[groups[n]]
            scale = np.divide(goals[n], now, out=np.ones(len(now)), where=now > 0)
            weight *= scale
            worst = max(worst, float(np.abs(scale - 1).max(initial=0.0)))
        errors.append(worst)
    return cells.set_column(cells.column_names.index("weight"), "weight", pa.array(weight)), errors


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with a ``weight`` by which their ``tokens`` meet all targets.

    ``targets`` maps a column to a table ``(column, target)`` of relative shares;
    values without tokens are left out. Ends when no share is off by more than
    ``tolerance`` of itself. If targets contradict each other, it ends when the
    error stops falling, and logs what remains. Weights average one over all tokens.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    weighted = cells.withColumn("weight", F.lit(1.0))
    for name, table in targets.items():
        present = table.join(cells.select(name).distinct(), name)
        whole = present.agg(F.sum("target")).first()[0] or 1.0
        weighted = weighted.join(present.select(name, (F.col("target") / whole * total).alias(f"goal_{name}")), name)
    weighted = rewrite(weighted)
    errors: list[float] = []
    if weighted.count() <= BROADCAST_CELLS:
        table, errors = _rake_in_memory(weighted.toArrow(), list(targets), tolerance)
        weighted = cells.sparkSession.createDataFrame(table, weighted.schema)
    while not errors or not _settled(errors, tolerance):
        off = []
        for name in targets:
            now = F.sum(F.col("tokens") * F.col("weight"))
            scale = weighted.groupBy(name).agg(F.when(now > 0, F.max(f"goal_{name}") / now).otherwise(1.0).alias(f"by_{name}"))
            weighted = weighted.join(scale, name).withColumn("weight", F.col("weight") * F.col(f"by_{name}"))
            off.append(F.max(F.abs(F.col(f"by_{name}") - 1)))
        weighted = rewrite(weighted)
        errors.append(max((x or 0.0 for x in weighted.agg(*(o.alias(str(i)) for i, o in enumerate(off))).first()), default=0.0))
        weighted = weighted.drop(*(f"by_{n}" for n in targets))
    if errors[-1] > tolerance:
        logging.getLogger(__name__).warning("Mixing targets contradict each other: shares are up to %.1f%% off.", 100 * errors[-1])
    return weighted.drop(*(f"goal_{n}" for n in targets))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float = BUDGET) -> DataFrame:
    """Sample ``docs(doc_id, source, lang, topic, n_tokens)`` to target token shares.

    Returns the drawn rows with all their columns, ``expected_copies`` (the
    calibrated sampling rate; above one, a document is repeated) and
    ``copies``. Together the copies hold about ``budget`` of the corpus'
    tokens. Null sources, languages and topics are values of their own, named
    by an empty string in ``targets``. Without targets, natural shares are
    flattened by ``FLATTEN``. Documents without words are not drawn.
    """
    kept = docs.drop("expected_copies", "copies").where("n_tokens > 0").select("*", *(_key(d).alias(f"_{d}") for d in DIMENSIONS))
    cells = materialize(kept.groupBy(*(F.col(f"_{d}").alias(d) for d in DIMENSIONS)).agg(F.sum("n_tokens").alias("tokens")))
    weights = rake(cells, targets or {d: flattened_targets(cells, d, p) for d, p in FLATTEN.items()})
    weights = weights.select(*(F.col(d).alias(f"_{d}") for d in DIMENSIONS), F.round(F.col("weight") * budget, 9).alias("expected_copies"))
    weights = F.broadcast(weights) if weights.count() <= BROADCAST_CELLS else weights
    draw = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(1 << 52)) / float(1 << 52)
    drawn = kept.join(weights, [f"_{d}" for d in DIMENSIONS]).withColumn("copies", F.floor(F.col("expected_copies") + draw).cast("int"))
    own = [c for c in docs.columns if c not in ("expected_copies", "copies")]
    return drawn.where("copies > 0").select(*own, "expected_copies", "copies")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents drawn for a mix with flattened source, language and topic shares."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix(materialize(with_topics(docs, keep_text=False)))
