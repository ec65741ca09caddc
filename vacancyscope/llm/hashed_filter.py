"""A set of 64-bit hashes in a table of bits whose size never grows.

It admits every member and few others, more as it fills up, so it only ever
saves work: whatever it lets through is checked exactly afterwards.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** BITS bits: at most 4 MB to send to each executor.
BITS = 25


def build(hashes: DataFrame, column: str = "hash") -> np.ndarray:
    """The table of the 64-bit integers in ``column``; at most 2 ** (BITS - 6) rows reach the driver."""
    place = F.shiftrightunsigned(F.col(column), 64 - BITS)
    words = (hashes.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow())
    table = np.zeros(1 << (BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def admits(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the table lets through."""
    place = hashes >> np.uint64(64 - BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def packed(table: np.ndarray | None) -> bytes | None:
    """The table as it is sent to tasks: one with few members takes little room."""
    return None if table is None else zlib.compress(table.tobytes(), 1)


def unpacked(sent: bytes | None) -> np.ndarray | None:
    return None if sent is None else np.frombuffer(zlib.decompress(sent), np.uint64)
