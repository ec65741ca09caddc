"""Similarity join of texts on word shingles, by chosen paths.

Every set of shingles is split again and again: a shared random order picks
about one of its members, those picked name the next part, and sets that picked
the same members in a row meet in one bucket. Sets that share most of their
members are likely to meet, others seldom are. Runs with new random orders are
repeated until a pair at the threshold is missed with no more than the allowed
chance. Sets that meet in a bucket are first compared by their sizes and short
sketches, which rule out most pairs by chance and never a similar one. Only sets
with a possible partner are sent to their buckets and compared exactly.

Texts with the same words are one text here. A bucket larger than a block is
compared block by block, so thousands of near copies spread over many tasks,
and tasks return counts of links and a few links that connect the same texts,
never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyscope import workspace
from vacancyscope.llm import hashed_filter
from vacancyscope.llm.arrow_groups import sorted_groups
from vacancyscope.llm.components import connected_components
from vacancyscope.llm.near_copies import sketches
from vacancyscope.llm.shingles import mix, shingles

DEPTH = 3
_COLUMNS = 4096


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with chance ``recall``.

    At the threshold a pair shares one picked member per level on average; the
    chance to meet is that of such a branching process to reach ``depth``.
    """
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def chosen_paths(members: np.ndarray, threshold: float, runs: int, depth: int = DEPTH) -> np.ndarray:
    """The buckets of one set, over all runs."""
    if not len(members):
        return np.empty(0, np.uint64)
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64))
    chance = np.uint64(min(1.0, 1 / (threshold * len(members))) * (2 ** 64 - 2048))
    for _ in range(depth):
        order = mix(members[None, :] ^ paths[:, None])
        path, member = np.nonzero(order <= chance)
        paths = mix(paths[path] + members[member] * np.uint64(3))
    return np.unique(paths)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        total += has @ has.T
    return total


def _first_met(key: tuple[int, int, int], rows: list[tuple], similar: np.ndarray) -> np.ndarray:
    """The pairs of ``similar`` that belong to these two blocks of a bucket, the first bucket that both sets share.

    ``rows`` start with the node, its block here and all its buckets.
    """
    bucket, low, high = key
    np.fill_diagonal(similar, False)
    if low < high:
        blocks = np.array([row[1] for row in rows])
        similar &= blocks[:, None] != blocks[None, :]
    if similar.any():
        earlier = [np.array([b for b in row[2] if b < bucket], np.int64) for row in rows]
        similar &= common_counts(earlier) == 0
    return similar


def _possible(key: tuple[int, int, int], rows: list[tuple], threshold: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Places of the sets that may be similar to one they first meet here: the key, the node and its block."""
    sizes = np.array([row[3] for row in rows])
    bits = np.unpackbits(np.frombuffer(b"".join(row[4] for row in rows), np.uint8).reshape(len(rows), -1), axis=1)
    bits = bits.astype(np.float32)
    ones = bits.sum(axis=1)
    # No more members than these are sure to be in one of two sets alone.
    apart = np.maximum(ones[:, None] + ones[None, :] - 2 * (bits @ bits.T), np.abs(sizes[:, None] - sizes[None, :]))
    similar = apart * (1 + threshold) <= (1 - threshold) * (sizes[:, None] + sizes[None, :]) + 1e-2
    found = _first_met(key, rows, similar).any(axis=1)
    return ((*key, row[0], row[1]) for row, some in zip(rows, found) if some)


def _linked(key: tuple[int, int, int], rows: list[tuple], threshold: float) -> Iterator[tuple[int, int, int]]:
    """Links first met in this bucket: (node, number of links, smallest node it is connected to here)."""
    nodes = np.array([row[0] for row in rows])
    sets = [np.frombuffer(row[3], np.uint64) for row in rows]
    sizes = np.array([len(s) for s in sets])
    common = common_counts(sets)
    # common / (a + b - common) >= threshold, without dividing
    similar = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
    similar = _first_met(key, rows, similar)
    roots = nodes.copy()
    while True:
        near = np.minimum(roots, np.where(similar, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (near == roots).all():
            break
        roots = near
    links = similar.sum(axis=1)
    return ((int(n), int(k), int(r)) for n, k, r in zip(nodes, links, roots) if k)


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999999, width: int = 5, block: int = 1024,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its class of similar texts and how many texts are similar to its own.

    Texts are compared as sets of ``width`` consecutive lower-case words.
    Returns ``id_col``, ``class_id`` (the smallest id among the texts connected
    by links, copies included) and ``n_links`` (different texts with a Jaccard
    similarity of ``threshold`` or more). Texts without words, null ones too,
    are copies of each other and link to nothing. Rows without an id take no
    part: their class is null. Rows that repeat an id count as one document.
    """
    runs = runs_needed(recall)
    workspace.ensure_checkpoint_dir(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, paths, sizes, drawn = [], [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").lower().split()
                runs_of_words = shingles(words, width)
                prints.append(hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest())
                paths.append(chosen_paths(runs_of_words, threshold, runs).view(np.int64))
                sizes.append(len(runs_of_words))
                drawn.append(sketches(np.zeros(len(runs_of_words), np.int64), runs_of_words, 1).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(prints, pa.binary()), pa.array(paths, pa.list_(pa.int64())),
                 pa.array(sizes, pa.int64()), pa.array(drawn, pa.binary())], ["id", "print", "paths", "size", "sketch"])

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (place for key, rows in sorted_groups(batches, 3) if len(rows) > 1 for place in _possible(key, rows, threshold))
        yield from _as_batches(found, {"bucket": pa.int64(), "low": pa.int32(), "high": pa.int32(), "node": pa.int64(), "own": pa.int32()})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (link for key, rows in sorted_groups(batches, 3) if len(rows) > 1 for link in _linked(key, rows, threshold))
        yield from _as_batches(found, {"node": pa.int64(), "links": pa.int64(), "root": pa.int64()})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).filter("id is not null")
    described = texts.mapInArrow(describe, "id long, print binary, paths array<long>, size long, sketch binary").checkpoint()
    distinct = described.groupBy("print").agg(F.min("id").alias("node"), F.first("paths").alias("paths"))
    places = distinct.select("node", F.explode("paths").alias("bucket"))
    # Buckets with the same members compare the same pairs: one of them is enough.
    buckets = (places.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"),
                    F.bit_xor(F.hash("node")).alias("y"))
               .filter("size > 1")
               .groupBy("size", "x", "y").agg(F.min("bucket").alias("kept")))
    blocks = F.ceil(F.col("size") / block).cast("int")
    placed = (places.join(buckets, F.col("bucket") == F.col("kept"))
              .groupBy("node").agg(F.collect_set(F.struct("bucket", blocks.alias("blocks"))).alias("buckets")))
    own = F.pmod(F.hash("node"), F.col("place.blocks"))
    keys = ["bucket", "low", "high"]
    met = (described.select("id", "size", "sketch").join(placed, F.col("id") == F.col("node"))
           .withColumn("place", F.explode("buckets"))
           .withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
           .select(F.col("place.bucket").alias("bucket"), F.least("own", "other").alias("low"),
                   F.greatest("own", "other").alias("high"), "node", "own", F.col("buckets.bucket").alias("all_buckets"),
                   "size", "sketch"))
    possible = (met.repartition(*keys).sortWithinPartitions(*keys)
                .mapInArrow(rule_out, "bucket long, low int, high int, node long, own int")
                .groupBy("node").agg(F.collect_set(F.struct(*keys, "own")).alias("places")).checkpoint())
    sets = _sets(texts, possible, width).join(possible, F.col("id") == F.col("node"))
    links = (sets.withColumn("place", F.explode("places"))
             .select("place.bucket", "place.low", "place.high", "node", "place.own",
                     F.array_distinct("places.bucket").alias("all_buckets"), "members")
             .repartition(*keys).sortWithinPartitions(*keys)
             .mapInArrow(compare, "node long, links long, root long").checkpoint())
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (distinct.select("print", "node")
             .join(counted.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
             .join(classes.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .select(F.col("print").alias("its_print"), F.coalesce("root", "node").alias("class_id"),
                     F.coalesce("links", F.lit(0)).alias("n_links")))
    found = (described.select("id", "print").join(named, F.col("print") == F.col("its_print"))
             .select(F.col("id").alias(id_col), "class_id", "n_links"))
    return found.union(docs.filter(F.col(id_col).isNull()).select(
        F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long")))


def _sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``id`` and ``members``: the sets of all rows whose id is a ``node``, and of few others."""
    sent = hashed_filter.packed(hashed_filter.build(nodes.select(F.xxhash64("node").alias("hash"))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = hashed_filter.unpacked(sent)
        for batch in batches:
            batch = batch.filter(pa.array(hashed_filter.admits(wanted, batch.column(2).to_numpy().view(np.uint64))))
            sets = [shingles((text.as_py() or "").lower().split(), width).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "members"])

    return texts.select("id", "body", F.xxhash64("id").alias("hash")).mapInArrow(build, "id long, members binary")


def _as_batches(rows: Iterator[tuple], columns: dict[str, pa.DataType], size: int = 8192) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), columns.values())], list(columns))


def drop_similar(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each class of similar texts, the smallest id; rows without an id stay."""
    dropped = (similar_texts(docs, threshold, id_col=id_col, text_col=text_col)
               .filter(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("dropped_id")).distinct())
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
