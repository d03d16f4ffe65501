"""Hashes of word sequences, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words.  None is remembered: hashing a word again is
    faster than looking it up, and takes no memory."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, np.uint64(size))
    for k in range(size):
        total = total * MULTIPLIER + words[k : k + n]
        total ^= total >> np.uint64(29)
    total *= MIX
    return total ^ (total >> np.uint64(32))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of all ``size``-word shingles in order.

    A to Z count as lower case, and words end at ASCII white space.  A
    shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashed = word_hashes(words)
    return sequence_hashes(hashed, min(size, len(words))) if words else hashed


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all shingles."""
    return np.unique(shingles(text, size))


def slot_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of a set's hashes fall into each of equal ranges, up to 255.
    There are about a quarter as many ranges as hashes, 16 at least."""
    bits = max(4, (len(hashes) // 4).bit_length())
    counts = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8)


def most_in_common(x: np.ndarray, y: np.ndarray) -> float:
    """An upper limit of the overlap of two sets, from their slot counts."""
    if max(x.max(), y.max()) == 255:
        return float("inf")
    slots = min(len(x), len(y))
    fold = lambda counts: counts.reshape(slots, -1).sum(axis=1, dtype=np.int64)
    return int(np.minimum(fold(x), fold(y)).sum())
