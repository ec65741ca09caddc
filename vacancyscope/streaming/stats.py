"""Statistics kept current while vacancy documents arrive.

The stream aggregates with Spark's state store (the same partial/final hash
aggregation as the batch statistic) and, after every micro-batch, replaces
the stored statistic with the complete current result.  Replacing is
idempotent, so a micro-batch re-run after a failure writes the same table;
the state and the source offsets live in the checkpoint, so a restarted
query resumes where it stopped without losing or double-counting documents.

Skill demand keeps mentions and the list count as state and divides when it
stores, because every new vacancy with a list changes every percentage.

Vacancies that are fetched again need more: the state keeps what each vacancy's
latest record counts for, so a newer record takes its predecessor's counts back.
Only these differences reach the stored tally, whose pointer names the last
micro-batch that it holds; one that runs again is not added twice.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vacancyscope.operators import stats
from vacancyscope.operators.details import usable_details
from vacancyscope.sources import store

TALLY = T.StructType().add("stat", "string").add("keyword", "string").add("n", "long")
CURRENT_STATS = T.StructType().add("stat", "string").add("keyword", "string").add("count", "double")


def _replace(spark: SparkSession, table: DataFrame, path: str, schema) -> None:
    store.replace_table(spark, table, path, schema)


def start_label_stat(spark: SparkSession, vacancies: DataFrame, field: str, stats_root: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<stats_root>/<field statistic>`` equal to the label counts so far."""
    name = store.SCHEDULE_STAT_NAME if field == "schedule" else store.EXPERIENCE_STAT_NAME
    counts = stats.label_counts(vacancies, field)
    path = store.stat_path(stats_root, name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _replace(batch.sparkSession, batch, path, store.STAT_SCHEMAS[name])

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_skill_stat(spark: SparkSession, vacancies: DataFrame, stats_root: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<stats_root>/skillWordCount`` equal to skill demand so far."""
    tally = stats.skill_tally(vacancies)
    path = store.stat_path(stats_root, store.SKILL_STAT_NAME)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The tally feeds both sides of the division; keep it for this batch.
        batch.persist()
        try:
            _replace(batch.sparkSession, stats.demand_from_tally(batch), path, store.SKILL_STAT)
        finally:
            batch.unpersist()

    writer = (tally.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _replace_record(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What one vacancy's counts change by, if a newer record of it arrived."""
    before, counted = state.get if state.exists else (None, "[]")
    newest, entries = before, counted
    for rows in batches:
        for fetch_seq, found in zip(rows["fetch_seq"], rows["entries"]):
            if newest is None or fetch_seq > newest:
                newest, entries = int(fetch_seq), found
    changes = Counter()
    if newest != before:
        for sign, record in ((1, entries), (-1, counted)):
            for entry in json.loads(record):
                changes[entry["stat"], entry.get("name")] += sign
        state.update((newest, entries))
    yield pd.DataFrame([(stat, name, n) for (stat, name), n in changes.items() if n], columns=TALLY.names)


def start_current_stats(details: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep all three statistics at ``path`` equal to those of each vacancy's latest usable record so far.

    ``details`` is a stream of landed detail responses in any order; see :func:`read_current_stats`.
    """
    named = F.filter(stats.stat_entries(), lambda e: (e["stat"] == "skill_base") | e["name"].isNotNull())
    records = usable_details(details.select("fetch_seq", "body"), ["fetch_seq"]).select("id", "fetch_seq", F.to_json(named).alias("entries"))
    changes = records.groupBy("id").applyInPandasWithState(
        _replace_record, TALLY, "fetch_seq long, entries string", "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, tally = batch.sparkSession, f"{path}/tally"
        last = store.current_version(spark, tally)[1]
        if not last or int(last) < batch_id:
            rows = batch.unionByName(store.read_table(spark, tally, TALLY)) if last else batch
            counts = rows.groupBy("stat", "keyword").agg(F.sum("n").alias("n")).where("n <> 0")
            store.replace_table(spark, counts, tally, TALLY, note=str(batch_id))
        current = stats.stats_from_tally(store.read_table(spark, tally, TALLY))
        store.replace_table(spark, current, f"{path}/stats", CURRENT_STATS)

    writer = changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_stats(spark: SparkSession, path: str) -> DataFrame:
    """``stat`` (``skill``, ``schedule`` or ``experience``), ``keyword`` and ``count`` as last stored."""
    if not store.table_exists(spark, f"{path}/stats"):
        return spark.createDataFrame([], CURRENT_STATS)
    return store.read_table(spark, f"{path}/stats", CURRENT_STATS)
