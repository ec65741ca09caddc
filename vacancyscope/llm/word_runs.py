"""Hashes of the words of many texts, and of runs of them, computed on whole arrays of bytes.

A text's bytes are summed up once, each times its own power of an odd number; a
word's hash is the difference of two sums, moved to power zero. A-Z count as
a-z. Two different words share a 64-bit hash as seldom as random numbers do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vacancyscope.llm.shingles import mix

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 1 << 64)
# So many bytes are taken at once if they hold the end of a piece or text.
PORTION = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))


@dataclass
class Words:
    """The words of a portion: first and last byte (exclusive), hash, text number, and piece number.

    ``last`` is the number of texts that end in the portion or before it.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    last: int

    def runs(self, length: int, seeds: np.ndarray | None = None) -> np.ndarray:
        """A hash of the ``length`` words from each word on, 0 where they are not in one piece.

        ``seeds`` holds a number for each text; runs in texts with different numbers differ.
        """
        places = max(len(self.start) - length + 1, 0)
        runs = np.zeros(places, np.uint64) if seeds is None else seeds[self.text[:places]]
        for at in range(length):
            runs = runs * np.uint64(_BASE) + self.hashes[at:at + places]
        runs = mix(runs)
        runs[self.piece[:places] != self.piece[length - 1:length - 1 + places]] = 0
        return runs


class Splitter:
    """Finds the words that ``spaces`` and ``breaks`` (ASCII characters) separate; a break also ends a piece."""

    def __init__(self, spaces: bytes, breaks: bytes = b""):
        self.separators = spaces, breaks
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[list(spaces)], self.kinds[list(breaks)] = 1, 2
        letters = np.arange(256)
        letters[65:91] += 32
        self.values = mix(letters.astype(np.uint64) + np.uint64(1))
        self.powers, self.undo = _powers(_BASE, PORTION), _powers(_UNDO, PORTION)

    def __reduce__(self) -> tuple:
        # The powers take 16 MB: each task makes its own, so that none are stored and sent with its code.
        return Splitter, self.separators

    def words(self, texts: pa.Array, whole: bool = False) -> Iterator[Words]:
        """The words of a binary column, a portion at a time; null texts have none.

        A portion ends with a text or piece, with ``whole`` only with a text.
        """
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = min(at + PORTION, end)
            if stop < end:
                stop = self._cut(data, offsets, at, stop, whole)
            yield self._split(data[at:stop], offsets - at)
            at = stop

    def _cut(self, data: np.ndarray, offsets: np.ndarray, at: int, stop: int, whole: bool) -> int:
        last = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
        if last > at:
            return last
        following = int(offsets[np.searchsorted(offsets, stop)])
        if whole:
            return following
        while stop < following:
            ends = np.flatnonzero(self.kinds[data[stop:min(stop + PORTION, following)]] == 2)
            if len(ends):
                return stop + int(ends[0]) + 1
            stop += PORTION
        return following

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        if len(data) >= len(self.powers):
            self.powers, self.undo = _powers(_BASE, len(data)), _powers(_UNDO, len(data))
        kinds = self.kinds[data]
        letter = np.zeros(len(data) + 2, bool)
        letter[1:-1] = kinds == 0
        border = np.zeros(len(data) + 1, bool)
        border[offsets[(offsets >= 0) & (offsets <= len(data))]] = True
        start = np.flatnonzero(letter[1:-1] & (~letter[:-2] | border[:-1]))
        end = np.flatnonzero(letter[1:-1] & (~letter[2:] | border[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * self.undo[start])
        text = np.searchsorted(offsets, start, "right") - 1
        piece = np.cumsum(kinds == 2)[start] + text if len(data) else start
        last = int(np.searchsorted(offsets, len(data), "right")) - 1
        return Words(data, start, end, hashes, text, piece, last)
