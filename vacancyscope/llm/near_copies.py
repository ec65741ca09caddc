"""Near copies by one-permutation MinHash.

One hash function fills all bins of a document's signature: each shingle falls
into the bin that its hash names, and the smallest one stays. An empty bin takes
the value of a full one that it draws by hashing its own number, again until the
draw is full, so equal sets draw alike. Documents whose signatures agree in all
bins of a band meet in a bucket.

In each bucket a few members are hubs, and every other member forms a candidate
pair with the hubs alone: a star, whose edges grow with the bucket and not with
its square. Short sketches rule out candidates that cannot be similar; the rest
are confirmed on their full sets. Members that are still apart from others in
their bucket are the hubs of further rounds, more of them each time, until all
of them have been compared, so no link in a bucket is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope import workspace
from vacancyscope.llm import hashed_filter
from vacancyscope.llm.components import connected_components
from vacancyscope.llm.shingles import mix
from vacancyscope.llm.word_runs import Splitter, Words

# Members of one bucket are dealt to so many tasks; its hubs go to each of them.
SLOTS = 8
# Words of 64 bits in a set's sketch.
SKETCH = 8


def bands_needed(similarity: float, rows: int, miss: float) -> int:
    """Bands after which documents of this similarity have met, but for a chance of ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity ** rows))


def signatures(text: np.ndarray, members: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """The smallest hash in each bin for each of ``texts`` sets; no bin stays empty unless the set is.

    ``members`` are 64-bit hashes that ascend within each ``text``.
    """
    place = ((members >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(text * bins + place, prepend=-1))
    found, full = np.zeros((texts, bins), np.uint64), np.zeros((texts, bins), bool)
    found[text[first], place[first]], full[text[first], place[first]] = members[first], True
    row, empty = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 1
    while len(row):
        draws = mix(np.arange(attempt * bins, (attempt + 1) * bins, dtype=np.uint64)) % np.uint64(bins)
        draw = draws.astype(np.int64)[empty]
        hit = full[row, draw]
        found[row[hit], empty[hit]] = found[row[hit], draw[hit]]
        row, empty = row[~hit], empty[~hit]
        attempt += 1
    return found


def buckets(signature: np.ndarray, bands: int) -> np.ndarray:
    """One bucket of each band for each set."""
    parts = signature.reshape(len(signature), bands, -1)
    value = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(parts), 1))
    for row in range(parts.shape[2]):
        value = mix(value * np.uint64(3) + parts[:, :, row])
    return value


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all runs of ``width`` words, once per text and ascending; a shorter text is one run."""
    length = np.bincount(words.text, minlength=1)
    text, runs = [], []
    for size in range(1, width + 1):
        found = words.runs(size)
        own = words.text[:len(found)]
        taken = found != 0 if size == width else (found != 0) & (length[own] == size)
        text.append(own[taken])
        runs.append(found[taken])
    text, runs = np.concatenate(text), np.concatenate(runs)
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.append(True, (text[1:] != text[:-1]) | (runs[1:] != runs[:-1]))[:len(text)]
    return text[new], runs[new]


def sketches(text: np.ndarray, members: np.ndarray, texts: int) -> np.ndarray:
    """For each bit of each set's sketch, whether an odd number of its members fall on it.

    Two sets' sketches differ in no more bits than there are members that only one of the sets has.
    """
    bits = 64 * SKETCH
    odd = np.bincount(text * bits + (members % np.uint64(bits)).astype(np.int64), minlength=texts * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(texts, SKETCH)


# Only ASCII white space separates words.
_SPLITTER = Splitter(b" \t\n\x0b\x0c\r")


def _portions(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The shingle sets of a binary column: number of texts, text numbers and hashes, for all texts in turn."""
    done = 0
    for words in _SPLITTER.words(texts, whole=True):
        text, runs = shingle_sets(words, width)
        yield words.last - done, text - done, runs
        done = words.last
    if done < len(texts):
        yield len(texts) - done, np.empty(0, np.int64), np.empty(0, np.uint64)


def near_copies(docs: DataFrame, percent: int = 85, width: int = 5, rows: int = 5, miss: float = 1e-7,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the component of near copies that it belongs to.

    A text is the set of its runs of ``width`` words in ASCII lower case; a
    shorter text is one run. Two texts are linked if they share ``percent`` or
    more of all runs that either has. Returns ``id_col``, ``n_shingles`` (the
    set's size), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (it is the smallest). Texts without words, null ones
    too, have no run and stand alone; rows that repeat an id count as one
    document if their texts are equal. Rows without an id have no component and
    are kept.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    bands = bands_needed(percent / 100, rows, miss)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts, text, runs in _portions(batch.column(1), width):
                sizes = np.bincount(text, minlength=texts)
                ends = np.append(0, np.cumsum(sizes)).tolist()
                prints = [hashlib.blake2b(runs[start:end].tobytes(), digest_size=16).digest() if end > start else None
                          for start, end in zip(ends, ends[1:])]
                places = buckets(signatures(text, runs, texts, bands * rows), bands).view(np.int64)
                first = pa.array(np.arange(texts + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, texts), pa.array(prints, pa.binary()), pa.array(sizes),
                     pa.ListArray.from_arrays(first, pa.array(places.ravel()))], ["id", "print", "size", "buckets"])
                at += texts

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("body"))
    described = texts.mapInArrow(describe, "id long, print binary, size long, buckets array<long>").checkpoint()
    # Documents with the same set are one node, named by the smallest id.
    nodes = (described.filter("print is not null and id is not null").groupBy("print", "size")
             .agg(F.min("id").alias("node"), F.first("buckets").alias("buckets")))
    links = _links(texts, nodes.select("node", "size", F.explode("buckets").alias("bucket")), percent, width, bands, rows)
    components = connected_components(links)
    named = (nodes.select("print", "node").join(components.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .select(F.col("print").alias("its_print"), F.coalesce("root", "node").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (described.select("id", "print", "size").join(named, F.col("print") == F.col("its_print"), "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def _links(texts: DataFrame, places: DataFrame, percent: int, width: int, bands: int, rows: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all nodes whose sets are similar and which share a bucket."""
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = (places.join(shared, "bucket")
               .select("bucket", "node", "size", F.col("node").alias("component"), F.lit(False).alias("used"),
                       F.lit(True).alias("apart"), F.xxhash64("node").alias("turn")).checkpoint())
    sets = _sets(texts, members, width, bands, rows).checkpoint()
    sketched = sets.select(F.col("id").alias("sketched"), "sketch", "buckets")
    links = compared = None
    hubs_each = 1
    while True:
        order = Window.partitionBy("bucket").orderBy("turn", "node")
        waiting = members.filter("apart and not used").withColumn("at", F.row_number().over(order))
        hubs = (waiting.filter(F.col("at") <= hubs_each)
                .join(sketched, F.col("node") == F.col("sketched"))
                .select(F.col("bucket").alias("in"), F.col("node").alias("hub"), F.col("size").alias("hub_size"),
                        F.col("sketch").alias("hub_sketch"), F.col("buckets").alias("hub_buckets"),
                        F.col("component").alias("hub_component")).checkpoint())
        if compared is not None and hubs.isEmpty():
            return links
        # The members of a large bucket are dealt to several tasks, its few hubs go to each.
        spread = hubs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
        slot = F.pmod("turn", F.lit(SLOTS)).cast("int")
        differing = sum(F.bit_count(F.col("sketch")[at].bitwiseXOR(F.col("hub_sketch")[at])) for at in range(SKETCH))
        # Similar sets share many buckets. The first is enough: unless links join the two, one of them becomes its hub.
        once = F.lit(True) if compared is None else F.array_min(F.array_intersect("buckets", "hub_buckets")) == F.col("bucket")
        # Sets of too different sizes cannot be similar, nor can those with too many members of their own.
        pairs = (members.join(sketched, F.col("node") == F.col("sketched"))
                 .join(spread, (F.col("bucket") == F.col("in")) & (slot == F.col("slot")))
                 .filter((F.col("component") != F.col("hub_component"))
                         & (100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size"))
                         & ((100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("hub_size"))))
                 .filter(once)
                 .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        compared = pairs if compared is None else compared.union(pairs)
        found = _similar(sets, pairs, percent).checkpoint()
        links = found if links is None else links.union(found)
        if waiting.filter(F.col("at") > hubs_each).isEmpty():
            return links
        components = connected_components(links).withColumnRenamed("node", "of")
        members = _apart(members.join(components, F.col("node") == F.col("of"), "left")
                         .join(hubs, (F.col("bucket") == F.col("in")) & (F.col("node") == F.col("hub")), "left")
                         .select("bucket", "node", "size", F.coalesce("root", "component").alias("component"),
                                 (F.col("used") | F.col("hub").isNotNull()).alias("used"), "turn")).checkpoint()
        hubs_each *= 4096


def _apart(members: DataFrame) -> DataFrame:
    """The members of buckets with several components, and whether they are outside the largest one.

    When all that are outside have been hubs, every two of different components have been compared.
    """
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1").select("bucket", "largest.component"))
    return (members.join(largest.withColumnRenamed("component", "main"), "bucket")
            .select("bucket", "node", "size", "component", "used", (F.col("component") != F.col("main")).alias("apart"), "turn"))


def _sets(texts: DataFrame, members: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``members``, ``sketch`` and ``buckets``: the full sets of all nodes that share a bucket."""
    sent = hashed_filter.packed(hashed_filter.build(members.select(F.xxhash64("node").alias("hash"))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = hashed_filter.unpacked(sent)
        for batch in batches:
            batch = batch.filter(pa.array(hashed_filter.admits(wanted, batch.column(2).to_numpy().view(np.uint64))))
            at = 0
            for texts, text, runs in _portions(batch.column(1), width):
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=texts))).astype(np.int32)
                places = buckets(signatures(text, runs, texts, bands * rows), bands).view(np.int64)
                fixed = [pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
                         for values in (sketches(text, runs, texts), places)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, texts), pa.ListArray.from_arrays(pa.array(ends), pa.array(runs.view(np.int64))), *fixed],
                    ["id", "members", "sketch", "buckets"])
                at += texts

    return (texts.filter("id is not null").select("id", "body", F.xxhash64("id").alias("hash"))
            .mapInArrow(build, "id long, members array<long>, sketch array<long>, buckets array<long>").distinct())


def _similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share ``percent`` or more of their union."""
    # A hub has many partners: its set goes to several tasks.
    slots = F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)))
    first = sets.select(F.col("id").alias("a"), F.col("members").alias("left"), slots.alias("slot"))
    second = sets.select(F.col("id").alias("b"), F.col("members").alias("right"), slots.alias("slot"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.withColumn("slot", F.pmod(F.xxhash64("b"), F.lit(SLOTS)).cast("int")).join(first, ["a", "slot"])
            .withColumn("slot", F.pmod(F.xxhash64("a"), F.lit(SLOTS)).cast("int")).join(second, ["b", "slot"])
            .filter(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b").distinct())
