"""Packing token sequences into training windows with next to no padding.

Documents are placed one by one as they are read. A document longer than the
window fills whole windows first; what is left goes where it keeps the counts
of partially filled windows most even: for every fill level the number of
windows at that level is tracked, and the level is chosen that makes the sum of
the squared counts smallest. Each task packs what it reads, so nothing is
shuffled. Windows still open at the end are run together and cut at window
length, and the last stretch is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vacancyscope.llm.word_ids import WordIds, split_words

#: Stands between words that are encoded together; a word that holds it is encoded alone.
_MARK = "\0"
#: Words that are encoded together.
_TOGETHER = 32


class Packer:
    """Places items into windows of ``size`` tokens by the sum-of-squares rule.

    An item is (document, start, ids, document length); ``ids`` is an array.
    ``closed`` collects full windows as lists of items. More than ``max_open``
    open windows are settled early, which bounds the memory.
    """

    def __init__(self, size: int, max_open: int = 4096):
        self.size = size
        self.max_open = max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.closed: list[list] = []

    def add(self, doc, ids: np.ndarray) -> None:
        total = len(ids)
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self.closed.append([(doc, start, ids[start:start + self.size], total)])
        if whole < total:
            self._place((doc, whole, ids[whole:], total))
            if self.counts.sum() > self.max_open:
                self.settle()

    def _place(self, item: tuple) -> None:
        length = len(item[2])
        levels = np.flatnonzero(self.counts[:self.size - length + 1])
        # Moving a window from one level to another changes the sum of squares
        # by twice the difference of their counts, plus a constant; full windows
        # are no longer counted.
        to = levels + length
        change = np.where(to == self.size, 1 - 2 * self.counts[levels],
                          2 + 2 * (self.counts[to] - self.counts[levels]))
        level = 0
        if len(levels) and (best := int(change.argmin())) >= 0 and change[best] <= 1 + 2 * self.counts[length]:
            level = int(levels[best])
        window = self.open[level].pop() if level else []
        window.append(item)
        if level:
            self.counts[level] -= 1
        if level + length == self.size:
            self.closed.append(window)
        else:
            self.counts[level + length] += 1
            self.open[level + length].append(window)

    def settle(self) -> None:
        """Close every open window without padding, cutting documents where windows end."""
        items = [item for level in sorted(self.open, reverse=True) for window in self.open[level] for item in window]
        self.open.clear()
        self.counts[:] = 0
        left = sum(len(item[2]) for item in items)
        window, room = [], 0
        for doc, start, ids, total in items:
            while len(ids):
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                    window = []
                    self.closed.append(window)
                window.append((doc, start, ids[:room], total))
                taken = min(room, len(ids))
                ids, start, room = ids[taken:], start + taken, room - taken


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    [mark] = encode([_MARK])[0]

    def encode_words(words: list[str]) -> Iterator[bytes]:
        # A text of a few words costs less than one for each, and less a word than
        # a long text; the mark's id tells where a word ends.
        for at in range(0, len(words), _TOGETHER):
            group = words[at:at + _TOGETHER]
            plain = [word for word in group if _MARK not in word]
            ids = encode([f" {_MARK} ".join([*plain, ""])])[0]
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(ids == mark)).tolist()
            found = (packed[first:last] for first, last in zip([0, *(end + 4 for end in ends)], ends))
            for word in group:
                yield next(found) if _MARK not in word else encode([word])[0].tobytes()

    return WordIds(encode_words)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenise every document and pack all tokens into sequences of at most ``size``.

    ``tokenizer_file`` is a tokenizer in JSON form whose pre-tokenizer splits at
    white space and that has one token for a NUL character; it is read on the
    driver and sent to the tasks. ``size`` is a power of two. Returns one row per
    piece of a document: ``id_col``, ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset``
    (tokens of the sequence before it). Sequences are full or a power of two
    long. Every document ends with ``end_id``, so a null or empty text is that
    one token; repeated rows and rows without an id are packed like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, packer = _word_ids(tokenizer_json), Packer(size)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for window in packer.closed:
                offset = 0
                for doc, start, ids, total in window:
                    rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            packer.closed.clear()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(ids), 64):
                words = [split_words(text or "") for text in texts[at:at + 64].to_pylist()]
                for doc, packed in zip(ids[at:at + 64], memory.join(words)):
                    packer.add(doc, np.frombuffer(packed + end, "<u4"))
                yield from closed()
        packer.settle()
        yield from closed()

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return docs.select(id_col, text_col).mapInArrow(
        pack, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
