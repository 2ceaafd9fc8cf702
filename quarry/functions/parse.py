"""Expressions that split raw text lines into typed fields.

Every check is a regular expression followed by a ``try_cast``, so a dirty
value becomes null (or fails validation) instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Patterns for numeric text. An optional minus sign is allowed for signed
#: integers and decimals; leading zeros are fine everywhere.
UNSIGNED_INT = r"^[0-9]+\z"
SIGNED_INT = r"^-?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_trimmed(line: Column | str, sep: str = ",", trim_chars: str = " ") -> Column:
    """Split on a literal separator (quotes are not honoured) and trim each piece."""
    pieces = F.split(_col(line), _regex_quote(sep), -1)
    return F.transform(pieces, lambda p: F.btrim(p, F.lit(trim_chars)))


def whitespace_fields(line: Column | str) -> Column:
    """Fields separated by runs of spaces and tabs; padding ignored, blank gives []."""
    return F.regexp_extract_all(_col(line), F.lit(r"[^ \t]+"), 0)


def piece(pieces: Column, n: int) -> Column:
    """The n-th piece, counted from 1; null past the end."""
    return F.get(pieces, n - 1)


def is_unsigned_int(text: Column) -> Column:
    return F.coalesce(text.rlike(UNSIGNED_INT), F.lit(False))


def is_signed_int(text: Column) -> Column:
    return F.coalesce(text.rlike(SIGNED_INT), F.lit(False))


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL), F.lit(False))


def int_or_null(text: Column, pattern: str = SIGNED_INT, type_: str = "int") -> Column:
    """Integer value when the text matches ``pattern`` and fits ``type_``, else null."""
    return F.when(text.rlike(pattern), text.try_cast(type_))


def decimal_or_null(text: Column, type_: str = "double") -> Column:
    """Decimal number when the text is plain decimal notation (no NaN, no exponent), else null."""
    return F.when(text.rlike(DECIMAL), text.try_cast(type_))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)
