"""End-to-end jobs. Each public job takes ``(spark, base_dir)`` - the folder
holding the input tables as ``<name>.parquet`` - and returns a DataFrame.
Jobs that must write (text folders, tables, checkpoints) write under the
session's shared checkpoint folder unless given an explicit location."""
