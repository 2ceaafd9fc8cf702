"""Stream sources over landed Parquet tables and helpers to run a query to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quarry.session import is_folder, table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<base_dir>/<name>.parquet``, a folder of part files or a single file.

    Part files landing in the folder are picked up by later runs; the
    source's own log in the checkpoint records which files were read.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked from its folder by name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
