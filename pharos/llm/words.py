"""Words and word shingles of a text, as numpy arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z (and no other letter) in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, width, np.uint64)
    for j in range(width):
        out = out * _STEP + hashes[j:j + count]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    hashes = hash_words(ascii_words(text))
    return np.unique(windows(hashes, min(width, len(hashes))).view(np.int64)) if len(hashes) else np.zeros(0, np.int64)
