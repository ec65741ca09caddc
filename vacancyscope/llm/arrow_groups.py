"""Groups of rows from Arrow batches that are sorted by a key."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Each run of rows that agree in the first ``keys`` columns, with the rows' other columns.

    One group is in memory at a time, beside the batch it ends in.
    """
    rows = (row for batch in batches for at in range(0, batch.num_rows, 1024)
            for row in zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns)))
    for key, group in groupby(rows, itemgetter(*range(keys)) if keys > 1 else lambda row: row[:1]):
        yield key, [row[keys:] for row in group]
