"""Token ids of whole texts, found once for each distinct word."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable


def pack_ids(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Remembers the packed ids of words; joined, they are the ids of a text.

    ``encode`` takes a list of distinct words and returns the packed ids of each. The
    memory holds at most ``limit`` words and starts afresh when it is full, so a
    worker's memory stays bounded whatever it reads.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 1_000_000):
        self.encode = encode
        self.limit = limit
        # A plain dict of strings is passed over by garbage collection; one of a subclass is not.
        self.known: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, given as its words."""
        words = set().union(*texts)
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = list(words)
        if new:
            self.known.update(zip(new, self.encode(new)))
        return [b"".join(map(self.known.__getitem__, text)) for text in texts]


def split_words(text: str) -> list[str]:
    """The stretches of ``text`` between single spaces and line feeds; some may be empty."""
    return text.replace("\n", " ").split(" ")
