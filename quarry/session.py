"""Session helpers: building a session, locating shared scratch space, reading tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job in this package expects; AQE re-plans joins and
#: skewed partitions from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh folder of
    its own, so that tests and laptops work out of the box.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="quarry-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).exists(_path(spark, path))


def is_folder(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).getFileStatus(_path(spark, path)).isDirectory()


def file_url(spark: SparkSession, path: str) -> str:
    """The full address of ``path``; local ones begin with three slashes."""
    return re.sub("^file:/+", "file:///", _file_system(spark, path).makeQualified(_path(spark, path)).toUri().toString())


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Used for small results that are read more than once, so that a lost
    executor never forces a recomputation from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rewrite(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, for tables that a loop joins in every round.

    A checkpoint keeps the size that Spark estimated from its plan. Joins
    multiply these estimates, so after some rounds planning would take longer
    than the work. A written table has its real size.
    """
    path = scratch_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
