"""How often two items belong to the same owner, for all pairs of items that do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of owners' lists that a task is sent at most, about.
HELD_ENTRIES = 10_000_000
#: Blocks that items are counted in at least, each by a task of its own.
MIN_BLOCKS = 32
#: Pairs that a task hands on at a time, about.
ROWS_HANDED_ON = 10_000
#: Low bits of an entry, which hold the item; the number of its owners is above them.
ITEM_BITS = 32


def _joined(lists: list[pa.ListArray]) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the lists in one array, and the length of each list."""
    values = [part.flatten().to_numpy() for part in lists]
    return np.concatenate(values), np.concatenate([pc.list_value_length(part).to_numpy() for part in lists]).astype(np.int64)


def _frequencies(items: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """The different items in rising order, and how often each occurs."""
    if len(items) < n_items // 16:
        return np.unique(items, return_counts=True)
    counts = np.bincount(items, minlength=n_items)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _most_similar(others: np.ndarray, n_both: np.ndarray, n_either: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` largest fractions ``n_both / n_either``, equal ones by item."""
    similarity = n_both / n_either
    places = np.arange(len(others))
    if len(others) > best:
        places = np.flatnonzero(similarity >= np.partition(similarity, -best)[-best])
    return places[np.lexsort((others[places], -similarity[places]))][:best]


def shared_owners(owned: DataFrame, owner: str, item: str, n_items: int, held_entries: int = HELD_ENTRIES,
                  best: int | None = None) -> DataFrame:
    """``(item, other, n_both)`` for every two different items that some owner has both of, in both orders.

    ``owned`` has no repeated rows; items are whole numbers from 0 to
    ``n_items - 1``. With ``best``, pairs are left out that cannot be among an
    item's ``best`` most similar others: those with the most owners of both per
    owner of either, equal ones by number.

    A task counts one block of items against one part of all items. It is sent
    the lists of every owner concerned, so its counts are final, and it goes
    through its items one by one. Its memory depends on the lists it is sent,
    which more parts keep short, and not on the number of pairs.
    """
    n_items = max(n_items, 1)
    parts = min(n_items, owned.count() // held_entries + 1)
    blocks = min(n_items, max(MIN_BLOCKS, parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = [batch for batch in batches if batch.num_rows]
        if not sent:
            return
        own, n_own = _joined([batch.column("own") for batch in sent])
        others, n_others = _joined([batch.column("others") for batch in sent])
        del sent
        row, start = np.repeat(np.arange(len(n_own)), n_own), np.cumsum(n_others) - n_others
        owners_of = np.zeros(n_items, np.int64)
        mask = (1 << ITEM_BITS) - 1
        owners_of[others & mask] = others >> ITEM_BITS
        others = (others & mask).astype(np.int32)
        order = np.argsort(own, kind="stable")
        own, row = own[order], row[order]
        bounds = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
        done, n_done = [], 0
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            this, n_this, lists = own[first] & mask, own[first] >> ITEM_BITS, row[first:end]
            ends = np.cumsum(n_others[lists])
            at = np.repeat(start[lists] - ends + n_others[lists], n_others[lists]) + np.arange(ends[-1])
            found, n_both = _frequencies(others[at], n_items)
            found, n_both = found[found != this], n_both[found != this]
            if best is not None:
                top = _most_similar(found, n_both, n_this + owners_of[found] - n_both, best)
                found, n_both = found[top], n_both[top]
            done.append((np.full(len(found), this), found, n_both))
            n_done += len(found)
            if end == len(own) or n_done >= ROWS_HANDED_ON:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*done, strict=True)],
                                                 names=[item, "other", "n_both"])
                done, n_done = [], 0

    def number(entry: F.Column) -> F.Column:
        return entry.bitwiseAND(F.lit((1 << ITEM_BITS) - 1))

    sizes = owned.groupBy(item).agg(F.count("*").alias("n_owners"))
    entry = F.shiftleft("n_owners", ITEM_BITS) + F.col(item).cast("bigint")
    lists = owned.select(owner, item).join(sizes, item).groupBy(owner).agg(F.collect_list(entry).alias("items"))
    dealt = (lists.select("items", F.explode(F.array_distinct(F.transform("items", lambda i: number(i) % blocks))).alias("block"))
             .select("items", "block", F.explode(F.array_distinct(F.transform("items", lambda i: number(i) % parts))).alias("part"))
             .select((F.col("block") * parts + F.col("part")).cast("int").alias("tile"),
                     F.filter("items", lambda i: number(i) % blocks == F.col("block")).alias("own"),
                     F.filter("items", lambda i: number(i) % parts == F.col("part")).alias("others")))
    return dealt.repartitionById(blocks * parts, "tile").select("own", "others").mapInArrow(
        count, f"{item} bigint, other bigint, n_both bigint")
