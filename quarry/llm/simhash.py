"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, per bit, the majority over a document's shingle hashes.
Two fingerprints that differ in at most ``d`` bits must agree up to one bit
in some segment once the 64 bits are cut into ``d // 2 + 1`` segments. Every
fingerprint is therefore indexed under each of its segments with one bit
left out; an equality join on those variants meets every close pair, and the
real distance is checked inside each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import shingle_hashes, space_words
from quarry.llm.skew import join_keys
from quarry.session import materialize, read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: A bucket of more fingerprints than this is dealt out in pairs of blocks.
BLOCK = 50_000
#: Buckets up to this size are compared row against row for a whole batch at once.
SMALL = 8


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the shingle hashes of one text; 0 without words."""
    hashes = shingle_hashes(space_words(text), width)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: F.Column, width: int = SHINGLE_WORDS) -> F.Column:
    """Fingerprint column (bigint, the 64 bits as they are) of a text column; null counts as empty."""
    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        out = np.fromiter((fingerprint(t.as_py(), width) for t in texts), np.uint64, len(texts))
        return pa.array(out.view(np.int64))
    return compute(text.cast("binary"))


def segments(max_bits: int) -> list[list[int]]:
    """Bit positions of the fewest segments of which one differs by at most one bit."""
    return [part.tolist() for part in np.array_split(np.arange(64), max_bits // 2 + 1)]


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and left-out bit: the bit, what remains of its segment, the fingerprint."""
    keep = [(bit, sum(1 << b for b in seg if b != bit)) for seg in segments(max_bits) for bit in seg]
    signed = [m - (1 << 64) if m >> 63 else m for _, m in keep]
    keys = F.array(*(F.struct(F.lit(bit).cast("tinyint").alias("bit"), F.col("fp").bitwiseAND(F.lit(m)).alias("rest"))
                     for (bit, _), m in zip(keep, signed, strict=True)))
    return prints.select(F.explode(keys).alias("k"), "fp").select("k.bit", "k.rest", "fp")


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join up every group of fingerprints connected by steps of at most ``max_bits``.

    Searches breadth first among what no earlier step has reached, so a dense
    group of near copies costs about its size, not its square.
    """
    left, queue, heads, tails = prints, [], [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        head = queue.pop()
        near = np.bitwise_count(left ^ head) <= max_bits
        if near.any():
            found, left = left[near], left[~near]
            heads.append(np.full(len(found), head))
            tails.append(found)
            queue.extend(found)
    return (np.concatenate(heads), np.concatenate(tails)) if heads else (prints[:0], prints[:0])


def _bucket_links(max_bits: int, block: int | None):
    """Task function: links between close fingerprints of each bucket of a partition sorted by bucket.

    With ``block`` set, the fingerprints of larger buckets are handed on
    unlinked (``b`` null, with the bucket's number of blocks) instead.
    """
    first_bits = [seg[0] for seg in segments(max_bits)]

    def batch_out(a, b, bucket=None, blocks=0):
        n = len(a)
        return pa.RecordBatch.from_arrays([
            pa.array(a.view(np.int64)), pa.array(b.view(np.int64)) if b is not None else pa.nulls(n, pa.int64()),
            pa.array(np.full(n, bucket or 0, np.int64)), pa.array(np.full(n, blocks, np.int32))],
            names=["a", "b", "bucket", "blocks"])

    def one_bucket(bit, rest, fps):
        if bit not in first_bits and len({*np.unique((fps >> np.uint64(bit)) & np.uint64(1)).tolist()}) == 1:
            return None  # equal in the whole segment: its first bit's bucket holds the same rows
        if block and len(fps) > block:
            return batch_out(fps, None, hash((int(bit), int(rest))), -(-len(fps) // block))
        a, b = spanning_links(fps, max_bits)
        return batch_out(a, b) if len(a) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last bucket so far, which the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            bit, rest, fps = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            fps = fps.view(np.uint64)
            cuts = np.flatnonzero((bit[1:] != bit[:-1]) | (rest[1:] != rest[:-1])) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(fps)]
            if held and (bit[0], rest[0]) != held[0][:2]:
                if out := one_bucket(*held[0][:2], np.concatenate([h[2] for h in held])):
                    yield out
                held = []
            if len(starts) == 1:
                held.append((bit[0], rest[0], fps))
                continue
            if held:
                held.append((bit[0], rest[0], fps[:ends[0]]))
                if out := one_bucket(*held[0][:2], np.concatenate([h[2] for h in held])):
                    yield out
                starts, ends = starts[1:], ends[1:]
            held = [(bit[-1], rest[-1], fps[starts[-1]:].copy())]
            starts, ends = starts[:-1], ends[:-1]
            sizes = ends - starts
            end_of = np.repeat(ends, np.where(sizes <= SMALL, sizes, 0))
            at = np.flatnonzero(np.repeat(sizes <= SMALL, sizes)) + (starts[0] if len(starts) else 0)
            for shift in range(1, SMALL):
                more = at + shift < end_of
                at, end_of = at[more], end_of[more]
                if not len(at):
                    break
                close = np.bitwise_count(fps[at] ^ fps[at + shift]) <= max_bits
                if close.any():
                    yield batch_out(fps[at[close]], fps[at[close] + shift])
            for i in np.flatnonzero(sizes > SMALL):
                if out := one_bucket(bit[starts[i]], rest[starts[i]], fps[starts[i]:ends[i]]):
                    yield out
        if held and (out := one_bucket(*held[0][:2], np.concatenate([h[2] for h in held]))):
            yield out
    return run


LINK_SCHEMA = "a bigint, b bigint, bucket bigint, blocks int"


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other.

    Not every close pair is listed, but any two are connected by listed links.
    """
    dealt = _variants(prints, max_bits).repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    found = materialize(dealt.mapInArrow(_bucket_links(max_bits, block), LINK_SCHEMA).distinct())
    # Buckets beyond the block size: every pair of blocks meets in a task of its own.
    mine = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    pairs = (found.where("b is null")
             .select("bucket", "blocks", "a", mine.alias("mine"))
             .select("bucket", "a", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.lit(segments(max_bits)[0][0]).cast("tinyint").alias("bit"),
                     F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("rest"),
                     F.col("a").alias("fp")))
    large = pairs.repartition("bit", "rest").sortWithinPartitions("bit", "rest").mapInArrow(
        _bucket_links(max_bits, None), LINK_SCHEMA)
    return found.where("b is not null").select("a", "b").union(large.select("a", "b"))


def group_labels(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(fp, n, first_id, root, component_id)`` for every distinct fingerprint of ``marked(doc_id, fp)``.

    ``n`` rows have the fingerprint. ``first_id`` is the smallest id with it,
    ``component_id`` that of its whole group. ``root`` names the group by a fingerprint, which tells
    groups apart even if an id occurs in several.
    """
    smallest = marked.groupBy("fp").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(smallest.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = materialize(roots.join(smallest.drop("n"), "fp"))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    grouped = linked.join(groups, "root").select("fp", "root", "group_id")
    return smallest.join(grouped, "fp", "left").select(
        "fp", "n", "first_id", F.coalesce("root", "fp").alias("root"), F.coalesce("group_id", "first_id").alias("component_id"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included. Null or empty texts have fingerprint 0 and link
    like any other; repeated rows stay; an id that is null never names a
    component (null if no linked document has an id).
    """
    marked = materialize(docs.select("doc_id", fingerprints(F.col("text"), width).alias("fp")))
    return join_keys(marked, group_labels(marked, max_bits), ["fp"], "n").select("doc_id", "fp", "component_id")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex digits and the smallest document id of its group."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents left when only the smallest id of each near-duplicate group stays.

    Of rows that repeat this id within the group, one stays; the same id on a
    text of another group stays too. Rows without an id cannot be told apart
    and all stay.
    """
    known = docs.where("doc_id is not null").withColumn("_text_hash", F.xxhash64("text"))
    marked = materialize(known.select("doc_id", "_text_hash", fingerprints(F.col("text")).alias("fp")))
    firsts = group_labels(marked).where("first_id = component_id").groupBy("root", F.col("component_id").alias("doc_id")).agg(
        F.min("fp").alias("fp"))
    kept = marked.join(firsts, ["doc_id", "fp"]).groupBy("doc_id", "fp").agg(F.min("_text_hash").alias("_text_hash"))
    return (known.join(kept, ["doc_id", "_text_hash"], "left_semi").dropDuplicates(["doc_id", "_text_hash"])
            .select(docs.columns).union(docs.where("doc_id is null")))
