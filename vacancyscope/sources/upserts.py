"""Tables that hold the latest record per key, kept by appending changes.

A batch of changes is written to its own folder and nothing else is touched, so a
small batch costs little however large the table is. A batch that is written
again after a stop replaces itself. Readers keep the highest ``fetch_seq`` of
each key over all folders. From time to time the changes are merged into a base
table that is replaced safely; later reads take the base and only newer batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancyscope.operators.details import latest_per_id
from vacancyscope.sources import store

COMPACT_EVERY = 50


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the base and of all batches that it does not hold yet."""
    base, merged = f"{path}/base", store.current_version(spark, f"{path}/base")[1]
    rows = spark.createDataFrame([], schema)
    if merged:
        rows = store.read_table(spark, base, schema)
    if store.table_exists(spark, f"{path}/changes"):
        changes = store.read_table(spark, f"{path}/changes", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
        rows = rows.unionByName(changes.filter(F.col("batch") > int(merged or -1)).drop("batch"))
    return rows


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The row with the highest ``fetch_seq`` of each ``keys`` value; nothing stored gives no rows."""
    return latest_per_id(_stored(spark, path, schema), keys)


def append_changes(rows: DataFrame, path: str, batch: int, schema: T.StructType, keys: Sequence[str],
                   compact_every: int = COMPACT_EVERY) -> None:
    """Add batch number ``batch`` (0, 1, ...) to the table at ``path``; every so many batches, merge them into the base."""
    spark = rows.sparkSession
    store.write_table(rows.select(*schema.names), f"{path}/changes/batch={batch}")
    if (batch + 1) % compact_every == 0:
        store.replace_table(spark, read_latest(spark, path, schema, keys), f"{path}/base", schema, note=str(batch))
