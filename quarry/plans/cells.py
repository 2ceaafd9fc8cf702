"""The keyed cell table built from the ``cell_puts`` write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import keyed
from quarry.operators.history import CellHistory
from quarry.session import materialize, read_table, scratch_path


def puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cell_puts")


def cell_table_scan(spark: SparkSession, base_dir: str, conflicts_path: str | None = None) -> DataFrame:
    """Current value of every cell in row-key order; conflicting cells are stored in ``conflicts_path`` instead."""
    state = materialize(keyed.resolve(puts(spark, base_dir)))
    keyed.record_conflicts(keyed.conflicts(state), conflicts_path or scratch_path(spark, "cell_conflicts"))
    return keyed.current_cells(state).orderBy(*keyed.CELL)


def cell_table_get(spark: SparkSession, base_dir: str, key_suffix: str = "011",
                   columns: tuple[str, ...] = ("profile:name",)) -> DataFrame:
    """Current cells of ``columns`` for every row key ending in ``key_suffix``."""
    writes = puts(spark, base_dir)
    keys = writes.where(F.col("row_key").endswith(key_suffix)).select("row_key")
    return keyed.get(writes, keys, list(columns))


def cell_table_upsert(spark: SparkSession, base_dir: str, cutoff: int | None = None,
                      store_path: str | None = None) -> DataFrame:
    """Build the stored table from writes up to ``cutoff`` (default: median version),
    then merge the later writes as one batch; rerunning the batch changes nothing."""
    writes = puts(spark, base_dir)
    if cutoff is None:
        cutoff = writes.agg(F.percentile_approx("version", 0.5, 1_000_000)).collect()[0][0]
    store = keyed.CellStore(spark, store_path or scratch_path(spark, "cell_store"))
    store.upsert(f"upto-{cutoff}", writes.where(F.col("version") <= cutoff))
    store.upsert(f"after-{cutoff}", writes.where(F.col("version") > cutoff))
    return store.current()


def cell_history_lookup(spark: SparkSession, base_dir: str, row_key: str | None = None, store_path: str | None = None,
                        n_files: int | None = None) -> DataFrame:
    """Everything the cells of one row key have held, by default of the key with the most writes.

    All writes are stored first; the lookup then reads only the files that can
    hold the key and logs how many these are.
    """
    writes = puts(spark, base_dir)
    history = CellHistory(spark, store_path or scratch_path(spark, "cell_history"))
    history.append(writes, n_files)
    if row_key is None:
        busiest = writes.groupBy("row_key").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "row_key").first()
        row_key = busiest.row_key if busiest else ""
    return history.periods_of(row_key)


_CURRENT = r"""
WITH w AS (SELECT row_key, family, qualifier, version, min(value) AS lo, max(value) AS hi
           FROM cell_puts WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT row_key, family, qualifier, arg_max(lo, version) AS lo, arg_max(hi, version) AS hi, max(version) AS version
      FROM w GROUP BY ALL)
"""

CELL_TABLE_SCAN_SQL = _CURRENT + r"""
SELECT row_key, family, qualifier, lo AS value, version FROM t WHERE lo = hi
ORDER BY row_key COLLATE "binary", family, qualifier
"""

CELL_TABLE_GET_SQL = _CURRENT + r"""
SELECT row_key, family, qualifier, lo AS value, version FROM t
WHERE lo = hi AND ends_with(row_key, '011') AND family = 'profile' AND qualifier = 'name'
"""

CELL_TABLE_UPSERT_SQL = CELL_TABLE_SCAN_SQL

CELL_HISTORY_LOOKUP_SQL = r"""
WITH k AS (SELECT row_key FROM cell_puts GROUP BY row_key ORDER BY count(*) DESC, row_key COLLATE "binary" LIMIT 1),
v AS (SELECT row_key, family, qualifier, version, CASE WHEN min(value) = max(value) THEN min(value) END AS value
      FROM cell_puts SEMI JOIN k USING (row_key) WHERE value IS NOT NULL GROUP BY ALL),
c AS (SELECT *, row_number() OVER w > 1 AND value IS NOT DISTINCT FROM lag(value) OVER w AS unchanged
      FROM v WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version)),
p AS (SELECT *, lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
      FROM c WHERE NOT unchanged)
SELECT row_key, family, qualifier, value, version AS valid_from, valid_to FROM p WHERE value IS NOT NULL
"""
