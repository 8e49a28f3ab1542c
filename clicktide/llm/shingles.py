"""Word shingles of a text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(31)


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; other letters keep their case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    count = max(1, len(hashes) - width + 1)
    mixed = np.full(count, min(width, len(hashes)), np.uint64)
    for offset in range(min(width, len(hashes))):
        mixed = (mixed ^ (mixed >> FOLD)) * MULTIPLIER + hashes[offset : offset + count]
    return np.unique(mixed ^ (mixed >> FOLD))
