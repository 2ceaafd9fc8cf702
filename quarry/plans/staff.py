"""Staff records staged as raw lines (``id,name,job,salary,city``): a staged
overwrite load, schema evolution, SQL reports and a keyed-cell load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import DECIMAL, SIGNED_INT, piece, split_trimmed
from quarry.operators import keyed, warehouse
from quarry.session import read_table, scratch_path

log = logging.getLogger(__name__)

#: Characters trimmed from each comma piece: space, tab, carriage return.
TRIM = " \t\r"
STAFF_COLUMNS = ["id", "name", "job", "salary", "city"]
#: The warehouse staff table is tab-delimited text.
TAB_DELIMITED = {"sep": "\t"}


def parse_staff(lines: DataFrame, *keep: str) -> DataFrame:
    """Typed staff fields with ``salary_text`` and the columns ``keep`` kept and a ``reason`` for rejected lines."""
    pieces = split_trimmed(F.col("line"), ",", TRIM)
    text = [F.nullif(piece(pieces, i), F.lit("")) for i in range(1, 6)]
    id_text, name, job, salary, city = text
    return lines.select(
        *keep, "line",
        F.when(id_text.rlike(SIGNED_INT), id_text.try_cast("int")).alias("id"),
        name.alias("name"), job.alias("job"),
        F.when(salary.rlike(DECIMAL), salary.try_cast("double")).alias("salary"),
        city.alias("city"), salary.alias("salary_text"),
    ).withColumn("reason", F.when(F.col("id").isNull(), F.lit("id is not an integer")))


def staff_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted staff rows straight from the lines (no tables involved)."""
    return parse_staff(read_table(spark, base_dir, "staff_lines")).where(F.col("reason").isNull())


def staged_load(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """Stage the lines, overwrite the typed staff table and the rejects table; return the staff table."""
    warehouse.ensure_database(spark, database)
    staging, staff, rejects = (f"{database}.{t}" for t in ("staff_staging", "staff", "staff_rejects"))
    warehouse.stage_lines(lines, staging)
    parsed = parse_staff(spark.table(staging))
    warehouse.replace_table(parsed.where(F.col("reason").isNull()).select(*STAFF_COLUMNS), staff)
    warehouse.replace_table(parsed.where(F.col("reason").isNotNull()).select("line", "reason"), rejects)
    return spark.table(staff)


def staff_staged_load(spark: SparkSession, base_dir: str, database: str = "quarry_staff") -> DataFrame:
    """The typed staff table after a staged, overwriting load of ``staff_lines``."""
    return staged_load(spark, read_table(spark, base_dir, "staff_lines"), database)


def _try_to_add(table: warehouse.VersionedTable, column: str, *definition: str) -> bool:
    try:
        table.add_column(column, *definition)
    except warehouse.ColumnExistsError:
        return False
    return True


def staff_schema_evolution(spark: SparkSession, base_dir: str, database: str = "staffdb",
                           report: dict | None = None) -> DataFrame:
    """Create the commented staff table, load it, widen salary to double, add a commented city.

    Adding city a second time is rejected and changes nothing.
    """
    warehouse.ensure_database(spark, database)
    table = warehouse.VersionedTable(spark, f"{database}.staff", using="csv", options=TAB_DELIMITED)
    table.create("id INT, name STRING, job STRING, salary DECIMAL(10,0)", comment="staff records")
    # Whole amounts of up to ten digits; a larger one is null and its row stays. Later runs find a wider table.
    salary = F.col("salary").try_cast("decimal(10,0)").cast(table.column_type("salary"))
    city = [F.lit(None).cast("string").alias("city")] if "city" in spark.table(table.name).columns else []
    rows = staff_rows(spark, base_dir).select("id", "name", "job", salary.alias("salary"), *city)
    table.overwrite(rows)
    table.change_type("salary", "double")
    added, again = (_try_to_add(table, "city", "string", "city name") for _ in range(2))
    log.info("staff_schema_evolution: city added=%s, second add accepted=%s", added, again)
    if report is not None:
        report.update(city_added=added, duplicate_add_accepted=again)
    return warehouse.describe_columns(spark, table.name)


def staff_salary_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total salary per city (null city its own group), by a parameterised SQL query."""
    return spark.sql("SELECT city, sum(salary) AS total_salary FROM {staff} GROUP BY city",
                     staff=staff_rows(spark, base_dir).select(*STAFF_COLUMNS))


def staff_lookup_by_id(spark: SparkSession, base_dir: str, staff_id: int = 1002) -> DataFrame:
    """Every staff row with the given id."""
    return spark.sql("SELECT * FROM {staff} WHERE id = :id", args={"id": staff_id},
                     staff=staff_rows(spark, base_dir).select(*STAFF_COLUMNS))


def staff_high_earners(spark: SparkSession, base_dir: str, bound: float = 25000.0) -> DataFrame:
    """Staff rows with salary at least ``bound``."""
    return spark.sql("SELECT * FROM {staff} WHERE salary >= :bound", args={"bound": bound},
                     staff=staff_rows(spark, base_dir).select(*STAFF_COLUMNS))


def staff_city_earners(spark: SparkSession, base_dir: str, bound: float = 10000.0,
                       city: str = "Porto Azul") -> DataFrame:
    """Staff rows in ``city`` earning strictly more than ``bound``."""
    return spark.sql("SELECT * FROM {staff} WHERE salary > :bound AND city = :city",
                     args={"bound": bound, "city": city},
                     staff=staff_rows(spark, base_dir).select(*STAFF_COLUMNS))


def staff_latest_listing(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One row per staff id: its latest listing by load time, file name and line number.

    Lines without an integer id go to the folder ``rejects_path``.
    """
    lines = read_table(spark, base_dir, "staff_file_lines")
    pieces = split_trimmed(F.col("line"), ",", TRIM)
    id_text, name, job, salary, city = (F.nullif(piece(pieces, i), F.lit("")) for i in range(1, 6))
    listed = lines.select(
        F.when(id_text.rlike(SIGNED_INT), id_text.try_cast("bigint")).alias("id"), "loaded_at", "file_name", "line_no", "line",
        F.struct(name.alias("name"), job.alias("job"), F.when(salary.rlike(DECIMAL), salary.try_cast("double")).alias("salary"),
                 city.alias("city")).alias("listing"))
    listed.where("id is null").select("file_name", "line_no", "loaded_at", "line").write.mode("overwrite").parquet(
        rejects_path or scratch_path(spark, "staff_rejects"))
    latest = F.max(F.struct("loaded_at", "file_name", "line_no", "listing")).alias("last")
    return listed.where("id is not null").groupBy("id").agg(latest).select("id", "last.listing.*", "last.loaded_at")


def keyed_staff_cells(rows: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """``(cells, conflicts)``: profile cells per staff id; a cell given two values in one load
    is not written and is reported instead."""
    src = rows.select("id", "name", "job", F.col("salary_text").alias("salary"), "city")
    cells = keyed.cells_from_rows(src, "id", "profile", ["name", "job", "salary", "city"], version)
    per_cell = cells.groupBy(*keyed.CELL, "version").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    good = per_cell.where(F.col("lo") == F.col("hi")).select(*keyed.CELL, F.col("lo").alias("value"), "version")
    bad = per_cell.where(F.col("lo") != F.col("hi")).select(*keyed.CELL, "version")
    return good, bad


def staff_keyed_load(spark: SparkSession, base_dir: str, version: int = 1, store_path: str | None = None) -> DataFrame:
    """Store staff records as versioned ``profile`` cells keyed by id, in the cell store.

    Cells with several values in this load are stored in ``conflicts/`` beside the table instead.
    """
    good, bad = keyed_staff_cells(staff_rows(spark, base_dir), version)
    path = store_path or scratch_path(spark, "staff_cells")
    store = keyed.CellStore(spark, path)
    store.upsert(f"staff-v{version}", good)
    keyed.record_conflicts(bad, f"{path}/conflicts")
    return store.current()


_STAFF = r"""
WITH p AS (SELECT list_transform(string_split(line, ','), lambda x: nullif(trim(x, ' ' || chr(9) || chr(13)), '')) AS s
           FROM staff_lines),
staff AS (SELECT CAST(s[1] AS INTEGER) AS id, s[2] AS name, s[3] AS job,
                 CASE WHEN regexp_matches(s[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(s[4] AS DOUBLE) END AS salary,
                 s[5] AS city, s[4] AS salary_text
          FROM p WHERE regexp_matches(s[1], '^-?[0-9]+$'))
"""

STAFF_LATEST_LISTING_SQL = r"""
WITH p AS (SELECT *, list_transform(string_split(line, ','), lambda x: nullif(trim(x, ' ' || chr(9) || chr(13)), '')) AS s
           FROM staff_file_lines)
SELECT CAST(s[1] AS BIGINT) AS id, s[2] AS name, s[3] AS job,
       CASE WHEN regexp_matches(s[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(s[4] AS DOUBLE) END AS salary,
       s[5] AS city, loaded_at
FROM p WHERE regexp_matches(s[1], '^-?[0-9]+$')
QUALIFY row_number() OVER (PARTITION BY CAST(s[1] AS BIGINT) ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1
"""
STAFF_STAGED_LOAD_SQL = _STAFF + "SELECT id, name, job, salary, city FROM staff"
STAFF_SALARY_BY_CITY_SQL = _STAFF + "SELECT city, sum(salary) AS total_salary FROM staff GROUP BY city"
STAFF_LOOKUP_BY_ID_SQL = _STAFF + "SELECT id, name, job, salary, city FROM staff WHERE id = 1002"
STAFF_HIGH_EARNERS_SQL = _STAFF + "SELECT id, name, job, salary, city FROM staff WHERE salary >= 25000"
STAFF_CITY_EARNERS_SQL = _STAFF + ("SELECT id, name, job, salary, city FROM staff "
                                   "WHERE salary > 10000 AND city = 'Porto Azul'")
STAFF_SCHEMA_EVOLUTION_SQL = r"""
SELECT * FROM (VALUES (1, 'id', 'int', NULL), (2, 'name', 'string', NULL), (3, 'job', 'string', NULL),
  (4, 'salary', 'double', NULL), (5, 'city', 'string', 'city name')) t(position, "column", data_type, comment)
"""
STAFF_KEYED_LOAD_SQL = _STAFF + r"""
, cells AS (SELECT CAST(id AS VARCHAR) AS row_key, 'profile' AS family, q AS qualifier, v AS value
            FROM staff CROSS JOIN LATERAL (VALUES ('name', name), ('job', job), ('salary', salary_text), ('city', city)) x(q, v)
            WHERE v IS NOT NULL)
SELECT row_key, family, qualifier, min(value) AS value, CAST(1 AS BIGINT) AS version FROM cells
GROUP BY row_key, family, qualifier HAVING min(value) = max(value)
"""
