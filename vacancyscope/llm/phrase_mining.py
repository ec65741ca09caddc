"""Collocations: phrases of two to four words that occur together more than their parts suggest.

Frequent phrases are found by dynamic itemset counting. The documents are dealt
into shards that are scanned in turn, again and again. All words are counted
from the first scan on; a longer phrase joins as soon as both phrases it extends
have reached the threshold, wherever the scan stands then, and leaves after it
has met every shard once. So phrases of all lengths are counted in one scan, and
what stays below the threshold is dropped for good after its own full cycle.

Which phrases have reached the threshold goes to the tasks as a table of bits of
fixed size (see ``hashed_filter``). It only ever gains members, so each shard is
counted for the phrases admitted now but not when it was last scanned. A phrase
let through by mistake is counted in full like any other.

Phrases are told apart by 64-bit hashes while they are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope import workspace
from vacancyscope.llm import hashed_filter
from vacancyscope.llm.shingles import mix
from vacancyscope.llm.word_runs import Splitter, Words

LONGEST = 4
_SPLITTER = Splitter(b" \t", b".,;:!?\n\x0b\x0c\r")
# A task passes on counts after so many phrases.
_HELD = 2_000_000
# Counts travel as arrays, one row for all phrases whose hashes begin with the same 16 bits.
_COUNTS = "cell int, hashes binary, counts binary, since binary"


def _seeds(languages: pa.Array) -> np.ndarray:
    known = languages.dictionary_encode()
    seeds = np.array([xxhash.xxh3_64_intdigest(language) for language in known.dictionary.to_pylist()], np.uint64)
    return seeds[known.indices.to_numpy()]


def _packed(hashes: np.ndarray, counts: np.ndarray, since: np.ndarray) -> pa.RecordBatch:
    """Counts of phrases in ascending order of their hashes, as rows of ``_COUNTS``; ``since`` is the first step counted."""
    cells = (hashes >> np.uint64(48)).astype(np.int32)
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    ends = np.append(first, len(cells)).astype(np.int32) * 8

    def rows(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])

    return pa.RecordBatch.from_arrays([pa.array(cells[first]), rows(hashes), rows(counts), rows(since)],
                                      ["cell", "hashes", "counts", "since"])


def _unpacked(batch: pa.RecordBatch) -> list[np.ndarray]:
    """All hashes, counts and first steps of rows of ``_COUNTS``."""
    found = []
    for column, kind in zip(batch.columns[1:], (np.uint64, np.int64, np.int64)):
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        found.append(np.frombuffer(column.buffers()[2], kind)[ends[0] // 8:ends[-1] // 8])
    return found


def _merger(least: int, open_since: int) -> Callable:
    """Sums up the counts of each phrase; keeps frequent phrases and those first counted at ``open_since`` or later."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(hashes: np.ndarray, counts: np.ndarray, since: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            counts, since = np.add.reduceat(counts[order], first), np.minimum.reduceat(since[order], first)
            kept = (counts >= least) | (since >= open_since)
            return _packed(hashes[first][kept], counts[kept], since[kept])

        held = [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                held = [np.concatenate(pair) for pair in zip(held, _unpacked(batch.slice(at, 1024)))]
                # Rows come by cell; the last cell may go on.
                whole = held[0] >> np.uint64(48) < held[0][-1] >> np.uint64(48)
                if whole.any():
                    yield summed(*[values[whole] for values in held])
                    held = [values[~whole] for values in held]
        if len(held[0]):
            yield summed(*held)
    return merge


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """``hash`` and ``n`` of the phrases with ``least`` occurrences."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                hashes, counts, _ = _unpacked(batch.slice(at, 1024))
                enough = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(hashes[enough].view(np.int64)), pa.array(counts[enough])], ["hash", "n"])
    return counted.mapInArrow(unpack, "hash long, n long")


def _counter(step: int, words_too: bool, now: np.ndarray | None, before: np.ndarray | None) -> Callable:
    """Counts a shard's words, and its longer phrases that ``now`` admits and ``before`` did not.

    The phrase without words counts all words of a language.
    """
    sent = hashed_filter.packed(now), hashed_filter.packed(before)
    begun = now is not None

    def admitted(table: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        return hashed_filter.admits(table, shorter[:-1]) & hashed_filter.admits(table, shorter[1:])

    def phrases(words: Words, seeds: np.ndarray, now: np.ndarray | None, before: np.ndarray | None) -> Iterator[np.ndarray]:
        shorter = words.runs(1, seeds)
        if words_too:
            yield shorter
            yield mix(seeds)[words.text]
        if not begun:
            return
        for length in range(2, LONGEST + 1):
            if len(shorter) < 2:
                return
            runs = words.runs(length, seeds)
            new = (runs != 0) & admitted(now, shorter)
            if before is not None:
                new &= ~admitted(before, shorter)
            yield runs[new]
            shorter = runs

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            return _packed(hashes, n, np.full(len(n), step))

        now, before = map(hashed_filter.unpacked, sent)
        found, held = [], 0
        for batch in batches:
            seeds = _seeds(batch.column(0))
            for words in _SPLITTER.words(batch.column(1)):
                for hashes in phrases(words, seeds, now, before):
                    found.append(hashes)
                    held += len(hashes)
                if held > _HELD:
                    yield summed()
                    found, held = [], 0
        if found:
            yield summed()
    return count


def frequent_phrases(texts: DataFrame, least: int, shards: int) -> DataFrame:
    """``hash`` and ``n`` of all phrases of up to four words with ``least`` occurrences in their language.

    ``texts`` has ``shard``, ``language`` and ``body`` (binary).
    """
    used: list[np.ndarray | None] = []
    counted = None
    now = None
    while True:
        step = len(used)
        before = used[step - shards] if step >= shards else None
        used.append(now)
        if step < shards or not np.array_equal(now, before):
            new = (texts.filter(F.col("shard") == step % shards).select("language", "body")
                   .mapInArrow(_counter(step, step < shards, now, before), _COUNTS))
            # After a full cycle a count is final.
            counted = ((new if counted is None else counted.union(new)).repartition("cell").sortWithinPartitions("cell")
                       .mapInArrow(_merger(least, step - shards + 2), _COUNTS).checkpoint())
            now = hashed_filter.build(_frequent(counted, least))
        elif all(np.array_equal(now, table) for table in used[-shards:]):
            return _frequent(counted, least).checkpoint()


def _speller(frequent: np.ndarray) -> Callable:
    """The words of all phrases that the table admits, once for each portion of text."""
    sent = hashed_filter.packed(frequent)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = hashed_filter.unpacked(sent)
        for batch in batches:
            seeds, languages = _seeds(batch.column(0)), batch.column(0)
            for words in _SPLITTER.words(batch.column(1)):
                data = words.data.tobytes().lower()
                for length in range(2, LONGEST + 1):
                    runs = words.runs(length, seeds)
                    places = np.flatnonzero((runs != 0) & hashed_filter.admits(table, runs))
                    hashes, first = np.unique(runs[places], return_index=True)
                    first = places[first]
                    spans = zip(words.start[first].tolist(), words.end[first + length - 1].tolist())
                    phrases = [b" ".join(data[start:end].split()).decode() for start, end in spans]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), languages.take(pa.array(words.text[first])), pa.array(phrases, pa.string())],
                        ["hash", "language", "phrase"])
    return spell


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each phrase: the hashes of its two parts at every cut, and of the shorter phrases inside it."""
    cut = pa.struct([("k", pa.int32()), ("left", pa.int64()), ("right", pa.int64())])
    for batch in batches:
        seeds = _seeds(batch.column(1))
        cuts, inner = [], []
        for words in _SPLITTER.words(batch.column(2).cast(pa.binary())):
            runs = [None, *[words.runs(length, seeds).view(np.int64).tolist() for length in range(1, LONGEST)]]
            first = np.flatnonzero(np.diff(words.text, prepend=-1)).tolist()
            for at, end in zip(first, [*first[1:], len(words.text)]):
                size = end - at
                cuts.append([{"k": k, "left": runs[k][at], "right": runs[size - k][at + k]} for k in range(1, size)])
                inner.append([run for length in range(2, size) for run in runs[length][at:end - length + 1]])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(cuts, pa.list_(cut)), pa.array(inner, pa.list_(pa.int64())), pa.array(mix(seeds).view(np.int64))],
            [*batch.schema.names, "cuts", "inner", "whole"])


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, shards: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's best ``top`` phrases of two to four words with at least ``least`` occurrences.

    Words are what spaces and tabs separate, in ASCII lower case; phrases do not
    reach over line ends or ``.,;:!?``. A phrase cut in two scores
    ``2000000 * a / (l + r)``, rounded down, from the occurrences of the whole
    and of both parts; its weakest cut counts, of equal ones the first. Phrases
    inside a longer one with ``covered`` percent of their occurrences are left
    out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``; equal scores are ranked by ``a``, then
    by phrase. Null texts are empty, a null language is ``und``, repeated rows
    count each time; without a frequent phrase no row returns.
    """
    workspace.ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.pmod(F.xxhash64(id_col), F.lit(shards)).alias("shard"),
                        F.coalesce(lang_col, F.lit("und")).alias("language"), F.col(text_col).cast("binary").alias("body")
                        ).filter("body is not null")
    frequent = frequent_phrases(texts, least, shards)
    spelled = (texts.select("language", "body")
               .mapInArrow(_speller(hashed_filter.build(frequent)), "hash long, language string, phrase string").distinct())
    phrases = (spelled.join(frequent.select(F.col("hash").alias("of"), F.col("n").alias("a")), F.col("hash") == F.col("of"))
               .select("hash", "language", "phrase", "a")
               .mapInArrow(_take_apart, "hash long, language string, phrase string, a long, "
                           "cuts array<struct<k: int, left: long, right: long>>, inner array<long>, whole long").checkpoint())
    left = frequent.select(F.col("hash").alias("left"), F.col("n").alias("l"))
    right = frequent.select(F.col("hash").alias("right"), F.col("n").alias("r"))
    # Decimals, since the product can pass 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    scored = (phrases.select("hash", "a", F.explode("cuts").alias("cut")).select("hash", "a", "cut.*")
              .join(left, "left").join(right, "right")
              .groupBy("hash").agg(F.min(F.struct(score, "k", "l", "r")).alias("weakest")))
    inside = (phrases.select(F.explode("inner").alias("part"), "a").groupBy("part").agg(F.max("a").alias("longer")))
    kept = (phrases.join(inside, F.col("hash") == F.col("part"), "left")
            .filter(F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}"))
            .select("hash", "language", "phrase", "a", "whole").join(scored, "hash"))
    order = Window.partitionBy("language").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = frequent.select(F.col("hash").alias("whole"), "n")
    return best.join(words, "whole").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a",
        "weakest.l", "weakest.r", "n", F.col("weakest.score").cast("long").alias("score"))
