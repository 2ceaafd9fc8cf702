"""Text expressions: word extraction, whitespace tokens, stop words, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

#: A word is a maximal run of Unicode letters, Unicode digits and underscore.
#: Java's ``\W`` is ASCII-only, so the classes are spelled out.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
#: Letters and digits only (no underscore), for mail text.
ALNUM_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case, then every maximal match of ``pattern``, in order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def ascii_only_words(words: Column | str) -> Column:
    """Delete characters above U+007F from each word; drop words left empty."""
    stripped = F.transform(_col(words), lambda w: F.regexp_replace(w, r"[^\x00-\x7F]", ""))
    return F.filter(stripped, lambda w: F.length(w) > 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case and split at every single whitespace character.

    Empty tokens from leading or repeated whitespace are kept, trailing empty
    tokens are dropped and an empty string gives ``['']`` - the behaviour of
    ``pyspark.ml.feature.Tokenizer`` - but with a locale-free lower-casing.
    """
    lowered = F.lower(_col(text))
    body = F.regexp_replace(lowered, r"(?<!\s)\s+$", "")  # tries each run of blanks once
    tokens = F.split(body, r"\s", -1)
    only_space = (F.length(lowered) > 0) & (F.length(body) == 0)
    return F.when(only_space, F.array().cast("array<string>")).otherwise(tokens)


def word_count(text: Column | str) -> Column:
    """Number of Unicode words (letters, digits, underscore) in the text."""
    return F.size(F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts once)."""
    return F.char_length(_col(text))


def english_stop_words() -> list[str]:
    """The standard English stop-word list shipped with Spark ML (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")
