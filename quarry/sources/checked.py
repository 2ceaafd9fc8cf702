"""Split parsed lines into valid rows and a quarantine of rejected lines.

A parse produces one frame holding a ``reason`` column (null for a valid
line). Only the quarantine is written - rejected lines are few - and the
valid rows stay a lazy plan over the raw input, so the valid side is never
materialised twice; a second scan of compressed Parquet costs less than
writing and re-reading a full parsed copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Checked:
    """Valid rows (lazy) and the folder holding the quarantined lines."""

    valid: DataFrame
    quarantine_path: str

    def quarantine(self) -> DataFrame:
        return self.valid.sparkSession.read.parquet(self.quarantine_path)


def first_failure(reason: Column, line: Column) -> Column:
    """An expression that fails the task on the first line with a non-null reason."""
    return F.when(reason.isNotNull(),
                  F.raise_error(F.concat(F.lit("invalid line ("), reason, F.lit("): "), line)))


def split_checked(parsed: DataFrame, reason: str, quarantine_path: str, valid_columns: list[str],
                  quarantine_columns: list[str], strict: bool = False, line: str = "line") -> Checked:
    """Write rejected rows to ``quarantine_path``; return the valid rows.

    With ``strict`` the job fails on the first invalid line instead.
    """
    reason_col = F.col(reason)
    if strict:
        parsed = parsed.where(first_failure(reason_col, F.col(line)).isNull())
    (parsed.where(reason_col.isNotNull()).select(*quarantine_columns)
     .write.mode("errorifexists").parquet(quarantine_path))
    return Checked(parsed.where(reason_col.isNull()).select(*valid_columns), quarantine_path)
