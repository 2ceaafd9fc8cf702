"""Words and word shingles of UTF-8 text, for use inside tasks."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42


def space_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case (``bytes`` methods touch ASCII only)."""
    return text.lower().split() if text else []


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words joined by spaces, repeats included.

    Fewer words than ``width`` make one shingle of them all; no words make none.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= width:
        return np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    return np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(words) - width + 1)
