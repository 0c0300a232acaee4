"""Words, word hashes and shingle hashes of texts, for code that runs inside tasks.

A word is a run of characters other than the six ASCII white-space characters,
which is what ``bytes.split()`` cuts. Hashes are 64 bits wide.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, length):
        total *= MULTIPLIER
        total += hashes[k:k + count]
    return mix(total)


def shingle_set(text: bytes | None, length: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, A-Z taken as a-z.

    A text with fewer words than ``length`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes = hash_words(words_of(text.lower() if text else text))
    return np.unique(hash_runs(hashes, min(length, len(hashes)))) if len(hashes) else hashes
