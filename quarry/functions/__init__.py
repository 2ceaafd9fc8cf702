"""Column expressions used across the jobs. All are built from native Spark
SQL functions, so they stay inside whole-stage code generation."""
