"""Catalog tables: staging, typed overwrite loads, and schema changes.

Spark's session catalog (data source tables) has no ``LOAD DATA`` or
``ALTER COLUMN ... TYPE``; loads overwrite from DataFrames, and a table whose
schema changes is kept in versions behind a view (:class:`VersionedTable`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def ensure_database(spark: SparkSession, name: str, comment: str | None = None) -> None:
    """Create the database if absent, located under the shared checkpoint folder.

    The session catalog lives as long as the application, so the folder is
    per application: a later application never trips over old table folders.
    """
    app = spark.sparkContext.applicationId
    location = f"{checkpoint_root(spark).rstrip('/')}/warehouse/{app}/{name}.db"
    extra = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{extra} LOCATION '{location}'")


def replace_table(df: DataFrame, table: str) -> None:
    """Overwrite ``table`` with ``df`` (created if absent); running twice gives the same table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def stage_lines(lines: DataFrame, table: str, column: str = "line") -> None:
    """Replace a one-string-column staging table with the given lines."""
    replace_table(lines.select(lines[column].cast("string").alias(column)), table)


def _comment(text: str | None) -> str:
    return " COMMENT '" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if text else ""


def _options(options: dict[str, str] | None) -> str:
    if not options:
        return ""
    return " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"


class ColumnExistsError(ValueError):
    """The table already has a column of that name."""


class VersionedTable:
    """A table whose columns can change while it is read: ``name`` is a view of its current version.

    A change prepares a version first and then points the view at it in one
    statement, so a stop at any moment leaves the old or the new table under
    its name. Earlier versions stay until someone drops them. One writer at a
    time is assumed.
    """

    CURRENT = "current_version"

    def __init__(self, spark: SparkSession, name: str, using: str = "parquet", options: dict[str, str] | None = None):
        self.spark, self.name, self.storage = spark, name, f"USING {using}{_options(options)}"

    def version(self) -> str:
        """The table that the view shows now."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{self.CURRENT}')").first().value

    def create(self, columns: str, comment: str = "") -> None:
        """Create the table with a column list, if absent."""
        if not self.spark.catalog.tableExists(self.name):
            version = self._new_version()
            self.spark.sql(f"CREATE TABLE {version} ({columns}) {self.storage}{_comment(comment)}")
            self._show(version, comment)

    def column_type(self, column: str) -> str:
        return next(c.dataType for c in self.spark.catalog.listColumns(self.name) if c.name == column)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows; columns go by place."""
        rows.write.insertInto(self.version(), overwrite=True)

    def change_type(self, column: str, new_type: str) -> None:
        """Cast ``column`` to ``new_type``, keeping rows and comments."""
        if self.column_type(column) == new_type:
            return
        old, version = self.version(), self._new_version()
        columns = self.spark.catalog.listColumns(old)
        defined = ", ".join(f"`{c.name}` {new_type if c.name == column else c.dataType}{_comment(c.description)}" for c in columns)
        self.spark.sql(f"CREATE TABLE {version} ({defined}) {self.storage}")
        cast = [F.col(c.name).cast(new_type) if c.name == column else F.col(c.name) for c in columns]
        self.spark.table(old).select(cast).write.insertInto(version)
        self._show(version)

    def add_column(self, column: str, type_: str, comment: str = "") -> None:
        """Append a column (old rows read null); raises ColumnExistsError, changing nothing, if it exists."""
        if column in self.spark.table(self.name).columns:
            raise ColumnExistsError(f"{self.name} already has a column {column}")
        version = self.version()
        if column not in self.spark.table(version).columns:  # else an earlier attempt stopped before the view was renewed
            self.spark.sql(f"ALTER TABLE {version} ADD COLUMNS (`{column}` {type_}{_comment(comment)})")
        self._show(version)

    def _new_version(self) -> str:
        return f"{self.name}__{uuid.uuid4().hex[:12]}"

    def _show(self, version: str, comment: str | None = None) -> None:
        if comment is None:
            comment = self.spark.catalog.getTable(self.name).description
        columns = ", ".join(f"`{c.name}`{_comment(c.description)}" for c in self.spark.catalog.listColumns(version))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} ({columns}){_comment(comment)} "
                       f"TBLPROPERTIES ('{self.CURRENT}' = '{version}') AS SELECT * FROM {version}")


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """``(position, column, data_type, comment)`` from catalog metadata, in table order."""
    rows = [(i + 1, c.name, c.dataType, c.description) for i, c in enumerate(spark.catalog.listColumns(table))]
    return spark.createDataFrame(rows, "position int, column string, data_type string, comment string")


def list_tables(spark: SparkSession, databases: list[str]) -> DataFrame:
    """``(database, table_name, n_columns, n_rows)`` of all tables in ``databases``, without temporary views.

    An absent database is an error.
    """
    out = spark.createDataFrame([], "database string, table_name string, n_columns int, n_rows bigint")
    for database in databases:
        if not spark.catalog.databaseExists(database):
            raise KeyError(f"there is no database {database}")
        for name in (t.name for t in spark.catalog.listTables(database) if not t.isTemporary):
            table = spark.table(f"`{database}`.`{name}`")
            out = out.union(table.agg(F.count("*").alias("n_rows")).select(
                F.lit(database), F.lit(name), F.lit(len(table.columns)), "n_rows"))
    return out.orderBy("database", "table_name")
