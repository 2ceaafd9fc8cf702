"""Benchmark passages inside documents, by a prefix-filtered join on word shingles.

A document holds a benchmark window (a fixed number of consecutive words of
an item) only if it holds all of the window's shingles, so it is enough to
look for one of them: the rarest. The join meets documents and windows on
that shingle only; its place in the window then fixes where the window would
have to begin and end in the document, and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import shingle_hashes
from quarry.session import materialize, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Size of the bit set that tells tasks which shingles can matter; the same (2 MB) for any benchmark.
FILTER_BITS = 1 << 24

#: ASCII letters and digits stay, in lower case, as does every byte of other characters; the rest parts words.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_TO_WORDS).split() if text else []


def _word_lists(text: F.Column) -> F.Column:
    @F.arrow_udf("array<binary>")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t.as_py()) for t in texts], pa.list_(pa.binary()))
    return compute(text.cast("binary"))


def _shingle_lists(words: F.Column, width: int) -> F.Column:
    @F.arrow_udf("array<bigint>")
    def compute(lists: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(w.as_py(), width).view(np.int64).tolist() for w in lists], pa.list_(pa.int64()))
    return compute(words)


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS, width: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct windows of ``items(item_id, text)``: their words, items, rarest shingle and its place.

    An item of fewer words than ``window`` is one window; one without words has
    none. Rarity counts the windows that hold a shingle; equally rare ones are
    taken in hash order.
    """
    listed = items.select("item_id", _word_lists(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = (listed.select("item_id", "words", F.explode(starts).alias("start"))
               .select("item_id", F.slice("words", F.col("start"), window).alias("window"))
               .groupBy("window").agg(F.collect_set("item_id").alias("items")))
    windows = materialize(windows.withColumn("shingles", _shingle_lists(F.col("window"), width)))
    placed = windows.select("window", "items", F.posexplode("shingles").alias("offset", "anchor"))
    counts = placed.groupBy("anchor").agg(F.count("*").alias("n"))
    rarest = placed.join(counts, "anchor").groupBy("window").agg(
        F.first("items").alias("items"), F.min(F.struct("n", "anchor", "offset")).alias("best"))
    return materialize(rarest.select("window", "items", "best.anchor", "best.offset"))


def _filter_of(anchors: DataFrame, bits: int) -> np.ndarray:
    """Bit set of the anchors' hashes; what reaches the driver is bounded by ``bits``."""
    at = anchors.select(F.pmod("anchor", F.lit(bits)).alias("bit")).distinct()
    words = at.groupBy(F.expr("bit div 32").alias("word")).agg(F.expr("bit_or(1L << int(bit % 32))").alias("value")).collect()
    out = np.zeros(bits // 32, np.uint32)
    for w in words:
        out[w.word] = w.value
    return out


def _candidates(wanted, bits: int, window: int, width: int, short: list[int]):
    """Task function: each document's digest and word count, and its places whose shingle may be an anchor.

    A place carries the words around it, as many as a window could reach.
    ``short`` lists the widths of anchors that are whole windows below ``width`` words.
    """
    place = pa.struct([("anchor", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("near", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = wanted.value
        for batch in batches:
            counts, places = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = []
                for size in [width, *short]:
                    if len(words) < size:
                        continue
                    hashes = shingle_hashes(words, size).view(np.int64)
                    bit = hashes % bits
                    for i in np.flatnonzero((flags[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1).tolist():
                        first = max(0, i + size - window)
                        found.append((int(hashes[i]), i, first, words[first:i + window]))
                counts.append(len(words))
                places.append([dict(zip(("anchor", "at", "first", "near"), f, strict=True)) for f in found])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "digest")), pa.array(counts, pa.int64()),
                                              pa.array(places, pa.list_(place))], names=["doc_id", "digest", "n_words", "places"])
    return run


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, width: int = SHINGLE_WORDS,
                  bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its words, those inside benchmark windows, and the items found.

    Columns ``doc_id, digest`` (MD5 of the text), ``n_words, n_hit, items``.
    Null and empty texts have no words and no hits; repeated rows stay.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(items, window, width)
    short = [r[0] for r in windows.select(F.size("window")).where(F.size("window") < width).distinct().collect()]
    wanted = spark.sparkContext.broadcast(_filter_of(windows, bits))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest string, n_words bigint, "
              "places array<struct<anchor:bigint,at:int,first:int,near:array<binary>>>")
    found = (docs.select("doc_id", F.md5("text").alias("digest"), F.col("text").cast("binary").alias("text"))
             .mapInArrow(_candidates(wanted, bits, window, width, short), schema))
    # Each document also gets a row of its own (``at`` -1) under a spread-out key that matches no window.
    own = F.struct(F.xxhash64("doc_id", "digest").alias("anchor"), F.lit(-1).alias("at"), F.lit(0).alias("first"),
                   F.array().cast("array<binary>").alias("near"))
    rows = found.select("doc_id", "digest", "n_words", F.inline(F.concat(F.array(own), "places")))
    begin = F.col("at") - F.col("first") - F.col("offset") + 1  # of the window among the words around the place
    fits = (rows.anchor == windows.anchor) & (F.col("at") >= 0) & (begin >= 1) & F.when(
        begin >= 1, F.slice("near", begin, F.size("window")) == F.col("window"))
    joined = rows.join(windows, fits, "left").select(
        "doc_id", "digest", "n_words", "at", (F.col("at") - F.col("offset")).alias("start"), F.size("window").alias("size"), "items")
    hit = F.when(F.col("start").isNotNull(), F.struct("start", "size"))
    grouped = joined.groupBy("doc_id", "digest", "n_words").agg(
        F.count_if(F.col("at") == -1).alias("copies"), F.collect_set(hit).alias("hits"), F.collect_set("items").alias("found"))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h.start, h.start + h["size"] - 1)))
    return (grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", "digest", "n_words", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
                    F.array_distinct(F.flatten("found")).alias("items")))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its words, the words inside benchmark windows and the items they come from."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark window, all columns as they are."""
    bad = contamination(docs, items).where("n_hit > 0").select(F.col("digest").alias("_digest")).distinct()
    return docs.join(bad, F.md5("text") == F.col("_digest"), "left_anti")
