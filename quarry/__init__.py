"""quarry: batch, streaming and machine-learning jobs over raw logs and tables, built on Spark.

The package is organised by role:

* ``functions`` - column expressions (parsing, text, units) and user functions.
* ``sources``   - readers and writers: line logs, text folders, CSV, JDBC.
* ``operators`` - reusable DataFrame transformations (profiling, encoding,
  keyed cell tables, warehouse tables, metrics, term statistics).
* ``ml``        - model fitting and scoring on ``pyspark.ml``.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
* ``plans``     - end-to-end jobs, each a function ``(spark, base_dir)``
  that reads the named tables under ``base_dir`` and returns a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "ml", "plans", "streaming"]
