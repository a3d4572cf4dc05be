"""Five-word shingle sets of texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WIDTH = 5
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles of a text, ascending.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text of fewer than five words is one shingle; one without
    words has none.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WIDTH + 1
    total = hashes[:n] * MULTIPLIERS[0]
    for k in range(1, WIDTH):
        total = mix(total + hashes[k:n + k] * MULTIPLIERS[k])
    return np.unique(total)
