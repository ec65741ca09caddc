"""Encoding texts as sentence pieces and back, with a weighted transducer.

The transducer is compiled from a vocabulary with merge ranks in three parts:
the normaliser marks spaces and puts one before the text; the piece arcs read a
piece's characters and write its id; the byte arcs spell characters that no
piece covers. A path's weight is the sum over its seams, where two pieces meet:
zero if byte-pair merging leaves that seam standing, infinite if it would have
joined pieces across it. The shortest path in the tropical semiring is then the
one segmentation that byte-pair encoding gives. Texts are composed with the
transducer word by word, since no piece reaches from a word into the next space,
and a word's path is found once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from vacancyscope.llm.word_ids import WordIds, pack_ids

SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in the order of their ids with what each one spells, and the ids of the 256 bytes.

    ``ranks`` orders the merges: of two possible ones the lower rank goes first.
    Pieces that never match text, such as end marks, have rank -1.
    """

    pieces: tuple[str, ...]
    ranks: tuple[int, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a sentence-piece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = dict.fromkeys(ids, -1)
    ranks |= {i: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
    return Vocabulary(tuple(model.id_to_piece(i) for i in ids), tuple(ranks[i] for i in ids),
                      tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)))


class Transducer:
    """Finds the pieces of words, and the text of ids."""

    def __init__(self, vocabulary: Vocabulary):
        rows = [(piece, rank, i) for i, (piece, rank) in enumerate(zip(vocabulary.pieces, vocabulary.ranks)) if rank >= 0]
        self.ids = {piece: i for piece, _, i in rows}
        self.ranks = {piece: rank for piece, rank, _ in rows if len(piece) > 1}
        self.byte_ids = vocabulary.byte_ids
        #: The two pieces whose merge makes a piece, found from the earliest merges up.
        self.halves: dict[str, tuple[str, str]] = {}
        self.stands = functools.lru_cache(maxsize=1 << 18)(self._stands)
        for piece in sorted(self.ranks, key=self.ranks.__getitem__):
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if self._made(left) and self._made(right) and self._stands(left, right, self.ranks[piece]):
                    self.halves[piece] = left, right
                    break
        #: What pieces end with, and whether that is a piece itself.
        self.endings = {piece[cut:]: False for piece in self.halves for cut in range(len(piece))}
        self.endings.update(dict.fromkeys(self.halves, True))
        merged = {c for piece in self.ranks for c in piece}
        alone = "" if "\n" in merged else "\n"
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ranks)
        self.words = re.compile(".+" if inner else f"{alone or '(?!)'}|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+", re.S)
        spelled = [piece.encode() if rank >= 0 else b"" for piece, rank in zip(vocabulary.pieces, vocabulary.ranks)]
        for byte, i in enumerate(vocabulary.byte_ids):
            spelled[i] = bytes([byte])
        self.spelled = spelled

    def _made(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self.halves

    def _stands(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether merges up to rank ``before`` leave the seam between two pieces.

        Going back in time, the piece merged last is taken apart; the seam falls
        if its neighbours of that time could merge sooner. Of equal merges the
        leftmost goes first.
        """
        ranks, tie = self.ranks, False
        while True:
            across = ranks.get(left + right, float("inf"))
            if across < before or (tie and across == before):
                return False
            of_left, of_right = ranks.get(left, -1), ranks.get(right, -1)
            if of_left < 0 and of_right < 0:
                return True
            tie = of_right >= of_left
            if tie:
                before, right = of_right, self.halves[right][0]
            else:
                before, left = of_left, self.halves[left][1]

    def encode_word(self, word: str) -> list[int]:
        """The ids on the shortest path through ``word``, a stretch that ``words`` matches."""
        last: list[str] = [""]
        for end in range(1, len(word) + 1):
            # Just one piece can come last on the path to ``end``.
            piece, start = word[end - 1], end - 1
            while start and not self.stands(last[start], piece):
                start -= 1
                while not self.endings[word[start:end]]:
                    start -= 1
                piece = word[start:end]
            last.append(piece)
        pieces, end = [], len(word)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        out: list[int] = []
        for piece in reversed(pieces):
            found = self.ids.get(piece)
            out += [found] if found is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return out

    def split(self, text: str) -> list[str]:
        """The normalised text in stretches that no piece crosses."""
        return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text.removeprefix(" ")


@functools.lru_cache(maxsize=1)
def _compiled(vocabulary: Vocabulary) -> tuple[Transducer, WordIds]:
    transducer = Transducer(vocabulary)
    return transducer, WordIds(lambda words: map(pack_ids, map(transducer.encode_word, words)))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the piece ids of each row's whole text, as an array of integers.

    A null or empty text has no ids. Repeated rows are encoded alike; other
    columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, memory = _compiled(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                packed = memory.join([transducer.split(text or "") for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The same rows with the text of their ids in the new column ``text_col``.

    Undoes the encoding exactly, save that the space mark (U+2581) in a text
    comes back as a space. Null ids give the empty text; bytes that are not
    UTF-8 become replacement characters.
    """
    place = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, _ = _compiled(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [transducer.decode(ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else [])
                         for ids in part.column(place)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, text_col])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField(text_col, StringType())]))
