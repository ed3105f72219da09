"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
WORD_CACHE = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of each word, computed once while the cache lasts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none.

    A-Z are lower-cased; words are runs without ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * MIX + ids[k : k + len(total)]
    return np.unique(mixed(total))
