"""A keyed table kept as folders of Parquet plus a log of merged batches.

Each batch writes only its own delta; reads merge the latest base with later
deltas, and deltas are compacted periodically. Nothing is deleted: superseded
folders stay until an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MergeOnReadTable:
    """A keyed table kept as a base snapshot plus per-batch delta folders.

    ``resolve`` must be an idempotent, associative merge (a maximum per key,
    for example): then the current table is ``resolve(base ∪ deltas)`` and a
    batch costs a write of its own size, not of the whole table. Every
    ``compact_every`` deltas, the merged state is written as a new base.

    Folders are written before their log entry, so a stop in between leaves
    the previous state current.
    """

    LOG = "version int, batch string, kind string, folder string"

    def __init__(self, spark: SparkSession, path: str, schema: str, resolve, compact_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.resolve = resolve
        self.compact_every = compact_every

    def log(self) -> list[tuple[int, str, str, str]]:
        try:
            rows = self.spark.read.schema(self.LOG).parquet(f"{self.path}/_log").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r.version, r.batch, r.kind, r.folder) for r in rows)

    def _live(self, entries) -> list[str]:
        """Folders of the latest base and the deltas logged after it."""
        last_base = max((i for i, e in enumerate(entries) if e[2] == "base"), default=-1)
        return [e[3] for e in entries[max(last_base, 0):] if e[2] in ("base", "delta")]

    def current(self) -> DataFrame:
        entries = self.log()
        folders = self._live(entries)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.schema(self.schema).parquet(*folders)
        return data if len(folders) == 1 and entries and entries[-1][2] == "base" else self.resolve(data)

    def _append(self, entries, batch_id: str, kind: str, df: DataFrame) -> None:
        version = (entries[-1][0] + 1) if entries else 1
        folder = f"{self.path}/{kind}-{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        entry = self.spark.createDataFrame([(version, batch_id, kind, folder)], self.LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_log")

    def apply(self, batch_id: str, delta: DataFrame) -> None:
        """Merge one batch (already in table form). Merging a batch again changes nothing but what is new in it."""
        self._append(self.log(), batch_id, "delta", self.resolve(delta))
        entries = self.log()
        if len(self._live(entries)) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Write the merged state as a new base; later reads skip the older folders."""
        entries = self.log()
        self._append(entries, f"compact-{entries[-1][0] if entries else 0}", "base", self.current())
