"""Removes passages that occur more than once in a corpus, by a distributed suffix array.

Sorting every suffix of a corpus would move each text many times over, so
texts are first rewritten as short strings of names without losing a repeat.
Every stretch of ``window`` bytes is anchored at the part of it that hashes
lowest, and neighbouring stretches share an anchor. Equal stretches have equal
anchors at the same place, so

* stretches whose anchor occurs nowhere else cannot repeat;
* strings that occur as a whole more than once repeat, and one is enough to
  compare others with;
* what remains is written as the bytes before its anchor, a name for the
  anchor, and the bytes after it.

The suffixes of these strings are sorted by the difference-cover algorithm
(:func:`suffix_ranks`). A stretch repeats if its suffix begins like a
neighbour in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.skew import join_keys
from quarry.operators.encode import numbered
from quarry.session import read_table, rewrite

WINDOW = 400
#: Stretches of a text that are anchored at a time.
CHUNK = 1 << 18
PLACE_BITS = np.uint64(24)
#: Rows that a task gathers before it hands them on.
HANDED_ROWS = 20_000
#: Bytes that a stretch has around its anchor where suffixes are sorted.
SYMBOLS = 4


def anchors(text: np.ndarray, window: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of stretches with a common anchor: place of the first and last stretch, and of the ``width`` anchor bytes."""
    factor, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
    n, have = len(text), 1
    hashes = text.astype(np.uint64) + np.uint64(1)
    while have < width:
        step = min(have, width - have)
        hashes = (hashes[:-step] * factor) ^ hashes[step:]
        hashes *= factor
        hashes ^= hashes >> shift
        have += step
    hashes = (hashes * factor >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    # The lowest of each run of `size`: the lowest to the end of one block or from the start of the next.
    size, starts = window - width + 1, n - window + 1
    blocks = np.concatenate([hashes, np.full(-len(hashes) % size, 2**64 - 1, np.uint64)]).reshape(-1, size)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()[size - 1:size - 1 + starts]
    at = (np.minimum(to_end, from_start) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
    first = np.concatenate([[0], cuts])
    return first, np.append(cuts, starts) - 1, at[first]


def anchored(text: bytes, start: int, end: int, window: int, width: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, anchor)`` places in ``text`` for all stretches that start from ``start`` up to ``end``."""
    for base in range(start, end + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK, end + 1 - base) + window - 1, base)
        yield from zip(*((places + base).tolist() for places in anchors(part, window, width)), strict=True)


def _strings(window: int, width: int):
    """Task function: every text as runs of stretches, each with its anchor's and its whole content's digest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(5)]
            for row, text in enumerate(batch.column(2)):
                text = text.as_py() or b""
                for first, last, at in anchored(text, 0, len(text) - window, window, width):
                    for column, value in zip(out, (row, first, last, xxh3_64_intdigest(text[at:at + width]) >> 1,
                                                   xxh3_64_intdigest(text[first:last + window]) >> 1), strict=True):
                        column.append(value)
                if len(out[0]) > HANDED_ROWS or row == batch.num_rows - 1:
                    rows = pa.array(out[0], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(out[1], pa.int32()), pa.array(out[2], pa.int32()),
                         pa.array(out[3], pa.int64()), pa.array(out[4], pa.int64())],
                        names=["doc_id", "text_hash", "first", "last", "anchor", "content"])
                    out = [[] for _ in range(5)]
    return run


def _pieces(window: int, width: int):
    """Task function: the unsettled runs of a text cut up at longer anchors, with the bytes around each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, out = batch.column("text")[row].as_py(), [[] for _ in range(6)]
                for span in batch.column("spans")[row].as_py():
                    for first, last, at in anchored(text, span["first"], span["last"], window, width):
                        for column, value in zip(out, (first, last, span["n"], xxh3_64_intdigest(text[at:at + width]) >> 1,
                                                       text[first:at], text[at + width:last + window]), strict=True):
                            column.append(value)
                same = pa.array([row] * len(out[0]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(same), batch.column("text_hash").take(same), pa.array(out[0], pa.int32()),
                     pa.array(out[1], pa.int32()), pa.array(out[2], pa.int64()), pa.array(out[3], pa.int64()),
                     pa.array(out[4], pa.binary()), pa.array(out[5], pa.binary())],
                    names=["doc_id", "text_hash", "first", "last", "n", "anchor", "before", "after"])
    return run


def smaller_keys(rows: DataFrame, keys: list[str], marked: F.Column | None = None) -> DataFrame:
    """``rows`` with the number of rows that have smaller ``keys`` (``below``), and of the ``marked`` ones among them.

    Keys are whole numbers. Rows are sorted by range; a range's sizes move up the counts of those after it.
    """
    rows = rows.withColumn("_marked", F.lit(False) if marked is None else marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, last, low = TaskContext.get().partitionId(), np.zeros(2, np.int64), None, np.zeros(2, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(k).to_numpy() for k in keys])
            marks = np.stack([np.ones(batch.num_rows, np.int64), batch.column("_marked").to_numpy(zero_copy_only=False)])
            before = seen[:, None] + np.cumsum(marks, axis=1) - marks
            new = np.append(last is None or bool((key[:, 0] != last).any()), (key[:, 1:] != key[:, :-1]).any(0))
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            below = np.where(start < 0, low[:, None], before[:, start])
            seen, last, low = seen + marks.sum(1), key[:, -1], below[:, -1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(new), part, np.int32)), pa.array(below[0]), pa.array(below[1])],
                names=[*batch.schema.names, "_part", "_below", "_marked_below"])

    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    counted = rewrite(ranged.mapInArrow(count, f"{fields}, _part int, _below bigint, _marked_below bigint"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = counted.groupBy("_part").agg(F.count("*").alias("_n"), F.count_if("_marked").alias("_m"))
    offsets = sizes.select("_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_n", "_m")))
    return counted.join(F.broadcast(offsets), "_part").select(
        *rows.columns[:-1], (F.col("_below") + F.col("_n")).alias("below"), (F.col("_marked_below") + F.col("_m")).alias("marked_below"))


def _listed(ranks: DataFrame) -> DataFrame:
    """``(sid, i, rank)`` rows as one array per string, summed where a place has several."""
    places = ranks.repartition("sid").groupBy("sid", "i").agg(F.sum("rank").alias("rank"))
    return places.groupBy("sid").agg(F.array_sort(F.collect_list(F.struct("i", "rank"))).alias("r")).select("sid", F.col("r.rank").alias("r"))


def suffix_ranks(strings: DataFrame) -> DataFrame:
    """``(sid, r)`` for ``strings(sid, s)``: ``r[i]`` is one more than the number of smaller suffixes in all strings.

    ``s`` is an array of names from 1 up; a string's end comes before any name,
    and equal suffixes share a rank. Suffixes at places that leave a remainder
    of 1 or 2 when divided by three are sampled: their first three names are
    sorted and named, and the strings of those names ranked by the same
    function. Any two suffixes then meet sampled ones after at most two names,
    which places the remaining suffixes among the sampled.
    """
    def name(i):
        return F.coalesce(F.get("s", i), F.lit(0))

    place = F.col("i")
    places = strings.withColumn("i", F.explode(F.sequence(F.lit(0), F.size("s") - 1)))
    triples = places.select("sid", "i", name(place).alias("a"), name(place + 1).alias("b"), name(place + 2).alias("c"))
    if (strings.agg(F.max(F.size("s"))).first()[0] or 0) <= 3:
        return _listed(smaller_keys(triples, ["a", "b", "c"]).select("sid", "i", (F.col("below") + 1).alias("rank")))
    named = smaller_keys(triples.where(place % 3 != 0), ["a", "b", "c"])
    sampled = named.select((F.col("sid") * 2 + place % 3 - 1).alias("sid"), "i", (F.col("below") + 1).alias("rank"))
    ranks = suffix_ranks(_listed(sampled).withColumnRenamed("r", "s"))
    odd = F.col("sid") % 2
    ranks = ranks.groupBy(F.floor(F.col("sid") / 2).alias("sid")).agg(
        F.max(F.when(odd == 0, F.col("r"))).alias("r1"), F.max(F.when(odd == 1, F.col("r"))).alias("r2"))

    def rank(i):
        third = F.floor(i / 3).cast("int")
        return F.coalesce(F.when(i % 3 == 1, F.get("r1", third)).when(i % 3 == 2, F.get("r2", third)), F.lit(0))

    places = rewrite(strings.join(ranks, "sid", "left")).withColumn("i", F.explode(F.sequence(F.lit(0), F.size("s") - 1)))
    rest = place % 3 == 0
    by_one = smaller_keys(places.where(place % 3 != 2).select(
        "sid", "i", rank(place).alias("own"), name(place).alias("a"), rank(place + 1).alias("b")), ["a", "b"], rest)
    by_two = smaller_keys(places.where(place % 3 != 1).select(
        "sid", "i", rank(place).alias("own"), name(place).alias("a"), name(place + 1).alias("b"), rank(place + 2).alias("c")),
        ["a", "b", "c"], rest)
    found = by_one.select("sid", "i", F.when(rest, F.col("below") + 1).otherwise(F.col("own") + F.col("marked_below")).alias("rank")).union(
        by_two.select("sid", "i", F.when(rest, F.col("below") - F.col("marked_below")).otherwise(F.col("own") + F.col("marked_below"))))
    return _listed(found)


def shared_prefixes(strings: DataFrame, length: int) -> DataFrame:
    """``(sid, i)`` of the suffixes of ``strings(sid, s)`` whose first ``length`` names also begin another suffix.

    Each suffix is compared with its neighbour in sorted order; the last of a range meets the first of the next.
    """
    ranked = strings.join(suffix_ranks(strings), "sid").where(F.size("s") >= length)
    suffixes = ranked.withColumn("i", F.explode(F.sequence(F.lit(0), F.size("s") - length))).select(
        "sid", "i", F.get("r", F.col("i")).alias("rank"), F.expr(f"slice(s, i + 1, {length})").alias("prefix"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def out(sid, i, prefix=None, edge=None):
            prefixes = pa.array([None] * len(sid) if prefix is None else [prefix], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(sid, pa.int64()), pa.array(i, pa.int32()), prefixes,
                                               pa.array([part] * len(sid), pa.int32()), pa.array([edge] * len(sid), pa.bool_())],
                                              names=["sid", "i", "prefix", "part", "is_last"])
        for batch in batches:
            if not batch.num_rows:
                continue
            sid, i = (batch.column(c).to_numpy() for c in ("sid", "i"))
            prefix = batch.column("prefix").flatten().to_numpy().reshape(-1, length)
            if last is None:
                yield out(sid[:1], i[:1], prefix[0], False)
            else:
                sid, i, prefix = np.append(last[0], sid), np.append(last[1], i), np.vstack([last[2], prefix])
            equal = (prefix[1:] == prefix[:-1]).all(1)
            either = np.append(equal, False) | np.insert(equal, 0, False)
            yield out(sid[either], i[either])
            last = sid[-1], i[-1], prefix[-1]
        if last is not None:
            yield out([last[0]], [last[1]], last[2], True)

    order = ["rank", "sid", "i"]
    compared = rewrite(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, "sid bigint, i int, prefix array<bigint>, part int, is_last boolean"))
    along = Window.orderBy("part", "is_last")  # two rows per range
    edges = compared.where("is_last is not null").select(
        "sid", "i", "is_last", (F.col("prefix") == F.lag("prefix").over(along)).alias("before"),
        (F.col("prefix") == F.lead("prefix").over(along)).alias("after"))
    met = edges.where(F.when(F.col("is_last"), F.col("after")).otherwise(F.col("before")))
    return compared.where("is_last is null").select("sid", "i").union(met.select("sid", "i")).distinct()


def with_copies(rows: DataFrame) -> DataFrame:
    """Those of ``rows(anchor, content, n, ...)`` whose anchor occurs again, with ``copies`` and ``mixed``.

    ``n`` says how many equal rows one stands for, ``copies`` how many have its
    content, and ``mixed`` whether its anchor has other contents too. Only
    numbers per anchor are compared at first, which rules out most rows.
    """
    rows = rewrite(rows)  # read twice, and dearer to compute than to store
    low, high, total = F.min("content"), F.max("content"), F.sum("n")
    again = rows.groupBy("anchor").agg((low != high).alias("mixed"), total.alias("total")).where("mixed or total > 1")
    found = rewrite(join_keys(rows, again, ["anchor"], "total"))
    counts = found.where("mixed").groupBy("anchor", "content").agg(F.sum("n").alias("copies"))
    alone = found.where("not mixed").withColumnRenamed("total", "copies")
    return rewrite(alone.unionByName(join_keys(found.where("mixed").drop("total"), counts, ["anchor", "content"], "copies")))


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, first, last)``: places in ``docs(doc_id, text_hash, text)`` where repeated stretches start.

    ``text`` is binary. A text may have many ranges, which may touch.
    """
    coarse, fine = window * 5 // 8, window - SYMBOLS
    doc, place = ["doc_id", "text_hash"], F.struct("doc_id", "text_hash", "first", "last")
    named = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash int, first int, last int"
    strings = with_copies(docs.mapInArrow(_strings(window, coarse), f"{named}, anchor bigint, content bigint").withColumn(
        "n", F.lit(1).cast("bigint")))
    whole = strings.where("copies > 1").select(*doc, "first", "last")

    # One of each string that shares its anchor with others goes on, cut at longer anchors. A written table has its
    # real size, so Spark spares the texts a shuffle if it is small enough to be broadcast.
    unsettled = strings.where("mixed").groupBy("anchor", "content").agg(F.min(place).alias("at"), F.max("copies").alias("n"))
    spans = rewrite(unsettled.select("at.*", "n").groupBy(*doc).agg(F.collect_list(F.struct("first", "last", "n")).alias("spans")))
    same_doc = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in doc]
    texts = docs.alias("d").join(spans.alias("s"), same_doc).select("d.*", "spans")
    pieces = texts.mapInArrow(_pieces(window, fine), f"{named}, n bigint, anchor bigint, before binary, after binary")
    pieces = with_copies(pieces.withColumn("content", F.xxhash64("before", "after")))
    copies = pieces.where("n = 1 and copies > 1").select(*doc, "first", "last")

    def names(part):  # the bytes of a binary column as numbers from 1 to 256
        digits, size = F.hex(part), F.length(part)
        listed = F.transform(F.sequence(F.lit(1), size), lambda i: F.conv(F.substring(digits, i * 2 - 1, F.lit(2)), 16, 10).cast("bigint") + 1)
        return F.when(size > 0, listed).otherwise(F.array().cast("array<bigint>"))

    key = ["anchor", "before", "after"]
    kinds = pieces.where("mixed").groupBy(*key).agg(F.min(place).alias("at"), F.max("copies").alias("copies"))
    anchor = F.array(F.shiftright("anchor", 1) + 257)
    written = rewrite(numbered(kinds, [F.col(c) for c in key], "sid").select(
        "sid", "copies", "at", F.concat(names("before"), anchor, names("after")).alias("s")))
    starts = shared_prefixes(written.select("sid", "s"), window - fine + 1).join(written.where("copies = 1"), "sid")
    start = F.col("at.first") + F.col("i")
    single = starts.select("at.doc_id", "at.text_hash", start.alias("first"), start.alias("last"))
    return whole.union(copies).union(single)


def merged(ranges: list[dict], window: int) -> list[dict]:
    """Byte spans ``{start, end}`` covered by the stretches that start in ``ranges``; spans that touch are one."""
    spans: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["first"]):
        if spans and r["first"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], r["last"] + window)
        else:
            spans.append({"start": r["first"], "end": r["last"] + window})
    return spans


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs(doc_id, text)`` as ``(doc_id, n_bytes, kept, n_spans)``, without what occurs more than once.

    Texts are read as UTF-8 bytes, null as empty. ``kept`` (binary) lacks every
    byte covered by a stretch of ``window`` bytes that also starts anywhere
    else, in the same text or another; ``n_spans`` counts the runs removed.
    Stretches never cross texts. Repeated rows are copies of each other like
    any other texts; ids may be null or repeated. ``window`` is 8 or more.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select("doc_id", F.hash("text").alias("text_hash"), text.alias("text"))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def merge(ranges: pa.Array) -> pa.Array:
        return pa.array([merged(r.as_py(), window) for r in ranges], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            text, found = text.as_py(), found.as_py() or []
            starts, ends = [0, *(s["end"] for s in found)], [*(s["start"] for s in found), len(text)]
            out.append(b"".join(text[a:b] for a, b in zip(starts, ends, strict=True)))
        return pa.array(out, pa.binary())

    found = repeated_ranges(keyed, window).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    found = rewrite(found.select("doc_id", "text_hash", merge("ranges").alias("spans")))
    same_doc = [F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("doc_id", "text_hash")]
    joined = keyed.alias("d").join(found.alias("r"), same_doc, "left")
    return joined.select("d.doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "spans").alias("kept"),
                         F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document: its bytes, how many of them stand in repeated passages, and a digest of the rest."""
    found = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
