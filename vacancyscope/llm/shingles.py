"""Word shingles of a text as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words, remembered until there are too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(words: list[str], width: int = 5) -> np.ndarray:
    """Hashes of each run of ``width`` words, each once; a shorter text is one run, no words are none."""
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        runs = runs * _MIX + hashed[at:at + len(runs)]
    return np.unique(mix(runs))
