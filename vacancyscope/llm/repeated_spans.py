"""Removing long byte strings that stand in more than one place, with suffix arrays.

Which strings can repeat is found first, without moving texts: in every window
of the given length the 16 bytes with the smallest hash are its anchor, so equal
windows have equal anchors. Neighbouring windows with one anchor form a context.
Contexts that are equal as a whole are counted by their hashes; of contexts that
share an anchor and differ, one copy of each is cut from its document. These
cuts are grouped into shards by anchor. Those that agree with another one around
their anchor are sorted by suffix arrays with Larsson-Sadakane refinement, which
shows the windows they have in common. An
anchor with very many different contexts fills several shards; their sorted
windows are then matched with each other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyscope import workspace
from vacancyscope.llm.arrow_groups import sorted_groups
from vacancyscope.llm.shingles import mix

GRAM = 16
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    count = _PIECE + 4096
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` bytes in a row."""
    if len(data) > _PIECE + width - 1:
        return np.concatenate([window_hashes(data[at:at + _PIECE + width - 1], width)
                               for at in range(0, len(data) - width + 1, _PIECE)])
    up, down = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    return mix((sums[width:] - sums[:-width]) * down[:len(data) - width + 1])


def contexts(text: bytes, width: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, hash of the context, first window, number of windows) for all windows of a text."""
    low = np.uint64((1 << 24) - 1)
    for base in range(0, len(text) - width + 1, _PIECE):
        piece = np.frombuffer(text, np.uint8, min(_PIECE + width - 1, len(text) - base), base)
        grams = window_hashes(piece, GRAM)
        # The smallest hash and, of equal ones, the first place: both in one number.
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        span, reach = width - GRAM + 1, 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        ends = np.append(starts[1:], len(place))
        anchors = grams[place[starts]].view(np.int64).tolist()
        for anchor, start, end in zip(anchors, starts.tolist(), ends.tolist()):
            digest = xxhash.xxh3_64_intdigest(text[base + start:base + end + width - 1])
            yield anchor, digest - (1 << 63), base + start, end - start


def equal_windows(data: np.ndarray, width: int) -> np.ndarray:
    """For every suffix of ``data``, its rank by the first ``width`` bytes; equal beginnings have equal ranks.

    Larsson-Sadakane refinement: suffixes sorted by their first bytes are sorted
    by twice as many with the ranks found so far, and only groups that are not
    yet single are touched again. ``width`` is 8 or more; ``data`` counts as
    followed by zeros.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    first = np.zeros(len(data), np.uint64)
    for at in range(8):
        first = (first << np.uint64(8)) | padded[at:at + len(data)]
    order = np.argsort(first)
    fresh = np.diff(first[order], prepend=~first[order[:1]]) != 0
    rank = np.empty(len(data) + width, np.int64)
    rank[len(data):] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(data)), 0))
    known = 8
    while known < width:
        step = min(known, width - known)
        sizes = np.bincount(rank[:len(data)], minlength=len(data))
        open_ = np.flatnonzero(sizes[rank[:len(data)]] > 1)
        if not len(open_):
            break
        group, then = rank[open_], rank[open_ + step]
        # One number for each pair sorts far faster than two columns.
        order = np.argsort(group * (len(data) + 1) + then + 1)
        open_, group, then = open_[order], group[order], then[order]
        place = np.arange(len(open_))
        new_group = np.diff(group, prepend=-2) != 0
        new_rank = new_group | (np.diff(then, prepend=-2) != 0)
        begun = np.maximum.accumulate(np.where(new_group, place, 0))
        rank[open_] = group + np.maximum.accumulate(np.where(new_rank, place, 0)) - begun
        known += step
    return rank[:len(data)]


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _may_repeat(anchors: np.ndarray, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Which cuts may share a window with another cut of their anchor; ``data`` holds the cuts one after the other.

    Equal windows have the anchor at the same place, so they agree in half of
    their other bytes before it or after it. A cut that agrees with no other in
    either half shares no window.
    """
    half = (width - GRAM + 1) // 2
    found = np.flatnonzero(window_hashes(data, GRAM).view(np.int64) == np.repeat(anchors, sizes)[:len(data) - GRAM + 1])
    of, first = np.unique(np.searchsorted(begins, found, "right") - 1, return_index=True)
    place = found[first]
    sides = window_hashes(data, half + GRAM)
    alike = np.zeros(len(begins), bool)
    for start in (place - half, place):
        inside = np.flatnonzero((start >= begins[of]) & (start + half + GRAM <= begins[of] + sizes[of]))
        _, side, times = np.unique(sides[start[inside]], return_inverse=True, return_counts=True)
        alike[of[inside]] |= times[side] > 1
    return alike


def _in_shard(cuts: list[tuple], width: int) -> Iterator[tuple]:
    """For (anchor, hash, parts, part, text) cuts: their windows that stand in another cut.

    Two windows of one cut are never equal: both have their anchor in the same spot.
    """
    def joined(cuts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(cut[4]) for cut in cuts], np.int64)
        return np.frombuffer(b"".join(cut[4] for cut in cuts), np.uint8), np.cumsum(sizes) - sizes, sizes

    alike = _may_repeat(np.array([cut[0] for cut in cuts], np.int64), *joined(cuts), width)
    runs: list[list[dict]] = [[] for _ in cuts]
    if alike.any():
        data, begins, sizes = joined([cuts[at] for at in np.flatnonzero(alike)])
        rank = equal_windows(data, width)
        whole = np.ones(len(data), bool)
        for begin, size in zip(begins, sizes):
            whole[begin + size - width + 1:begin + size] = False
        twice = np.bincount(rank[whole], minlength=len(data))[rank] > 1
        for at, begin, size in zip(np.flatnonzero(alike), begins, sizes):
            runs[at] = _runs(twice[begin:begin + size - width + 1])
    for (anchor, digest, parts, part, text), found in zip(cuts, runs):
        prints = window_hashes(np.frombuffer(text, np.uint8), width).view(np.int64) if parts > 1 else None
        yield anchor, digest, part, found, prints


def repeated_spans(docs: DataFrame, width: int = 200, shard_bytes: int = 1 << 21, most_contexts: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the bytes that lie in a repeated string of ``width`` bytes.

    Returns ``id_col``, ``n_bytes`` (of the text in UTF-8), ``removed`` (first
    byte and byte after the last of each maximal stretch) and ``kept`` (the other
    bytes). A string repeats if it starts anywhere else, the same text included.
    Matches never cross texts. Null counts as empty. Rows that repeat or lack an
    id count like any other.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.hash(body).alias("mark"), body.alias("body"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                rows = [(i, *context) for i, text in enumerate(part.column(2).to_pylist())
                        for context in contexts(text.encode(), width)]
                if rows:
                    of, *found = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [*part.select([0, 1]).take(pa.array(of)).columns, *map(pa.array, found)],
                        ["id", "mark", "anchor", "digest", "start", "windows"])

    path = workspace.new_run_dir(docs.sparkSession, "repeated-spans")
    (texts.mapInArrow(find, f"id {kind}, mark int, anchor long, digest long, start long, windows long")
     .write.parquet(f"{path}/contexts"))
    every = docs.sparkSession.read.parquet(f"{path}/contexts")
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor")
    every.join(shared, "anchor").write.parquet(f"{path}/shared")
    places = docs.sparkSession.read.parquet(f"{path}/shared")

    distinct = places.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "mark", "start", "windows")).alias("one"))
    variety = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1")
    parts = F.ceil(F.col("contexts") / most_contexts).cast("int")
    wanted = (distinct.join(variety, "anchor")
              .select("one.id", "one.mark", F.struct("anchor", "digest", parts.alias("parts"), "one.start", "one.windows").alias("cut"))
              .groupBy("id", "mark").agg(F.collect_list("cut").alias("cuts"))
              .withColumnsRenamed({"id": "its_id", "mark": "its_mark"}))
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("mark") == F.col("its_mark"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows = []
                for text, cuts in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    data = text.encode()
                    rows += [(c["anchor"], c["digest"], c["parts"], c["digest"] % c["parts"],
                              data[c["start"]:c["start"] + c["windows"] + width - 1]) for c in cuts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["anchor", "digest", "parts", "part", "text"])

    run = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(cuts: list[tuple]) -> pa.RecordBatch:
            columns = zip(*_in_shard(cuts, width))
            kinds = (pa.int64(), pa.int64(), pa.int32(), run, pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              ["anchor", "digest", "part", "runs", "prints"])

        shard, size = [], 0
        for (anchor, part), rows in sorted_groups(batches, 2):
            shard += [(anchor, digest, parts, part, text) for digest, parts, text in rows]
            size += sum(len(row[2]) for row in rows)
            if size >= shard_bytes:
                yield results(shard)
                shard, size = [], 0
        if shard:
            yield results(shard)

    cuts = (texts.join(wanted, same).select("body", "cuts")
            .mapInArrow(cut, "anchor long, digest long, parts int, part int, text binary"))
    sorted_ = (cuts.select("anchor", "part", "digest", "parts", "text")
               .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
               .mapInArrow(sort, "anchor long, digest long, part int, runs array<struct<first:long,last:long>>, prints array<long>"))
    sorted_.write.parquet(f"{path}/sorted")
    sorted_ = docs.sparkSession.read.parquet(f"{path}/sorted")

    # Windows of an anchor that fills several shards: those that stand in two of them.
    windows = sorted_.filter("prints is not null").select("anchor", "digest", "part", F.posexplode("prints").alias("at", "print"))
    across = (windows.groupBy("anchor", "print").agg(F.min("part").alias("a"), F.max("part").alias("b"))
              .filter("a <> b").select("anchor", "print"))
    one_run = F.array(F.struct(F.col("at").cast("long").alias("first"), F.col("at").cast("long").alias("last")))
    runs = (sorted_.select("anchor", "digest", F.explode("runs").alias("run"))
            .union(windows.join(across, ["anchor", "print"]).select("anchor", "digest", F.explode(one_run)))
            .groupBy("anchor", "digest").agg(F.collect_list("run").alias("runs")))
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("one.windows") - 1).alias("last")))
    repeated = (distinct.join(runs, ["anchor", "digest"], "left")
                .select("anchor", "digest", F.when(F.col("times") > 1, all_of_it).otherwise(F.col("runs")).alias("runs"))
                .filter("runs is not null"))
    spans = (places.join(repeated, ["anchor", "digest"])
             .select("id", "mark", F.transform("runs", lambda r: F.struct(
                 (F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"] + width).alias("end"))).alias("spans"))
             .groupBy("id", "mark").agg(F.flatten(F.collect_list("spans")).alias("spans"))
             .withColumnsRenamed({"id": "its_id", "mark": "its_mark"}))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                rows = []
                for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data, removed, kept, after = text.encode(), [], [], 0
                    for span in sorted(found or (), key=lambda s: s["first"]):
                        if removed and span["first"] <= removed[-1]["last"]:
                            removed[-1]["last"] = max(removed[-1]["last"], span["end"])
                        else:
                            removed.append({"first": span["first"], "last": span["end"]})
                    for span in removed:
                        kept.append(data[after:span["first"]])
                        after = span["last"]
                    rows.append((len(data), removed, b"".join([*kept, data[after:]])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), run, pa.binary())))],
                    [id_col, "n_bytes", "removed", "kept"])

    return (texts.join(spans, same, "left").select("id", "body", "spans")
            .mapInArrow(remove, f"`{id_col}` {kind}, n_bytes long, removed array<struct<first:long,last:long>>, kept binary"))
