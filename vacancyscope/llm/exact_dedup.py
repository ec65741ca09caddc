"""Exact deduplication: documents whose texts are the same but for ASCII case.

Copies are found by grouping on a 128-bit content hash. The text itself is part
of the grouping key, so the aggregation compares bytes inside each hash group
and two different texts with one hash stay apart. Spark combines the copies
within each task before the shuffle, so a text that makes up a third of all
rows reaches the next stage as one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty.

    ``lower`` does the same for pure ASCII texts and is much faster there.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: which document stays for its text, and whether it is this one.

    Returns ``id_col``, ``keep_id`` (the greatest id among equal texts),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` (of the
    text in ASCII lower case, UTF-8). Null texts count as empty. Rows that
    repeat both id and text stand or fall together; a row without an id stays
    only if no copy has one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("body"))
    groups = (texts.groupBy(F.unhex(F.md5("body")).alias("hash"), "body")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
              .filter("size > 1")
              .select(F.col("hash").alias("group_hash"), F.unhex(F.sha2("body", 256)).alias("group_sha"),
                      "keep_id", "size"))
    rows = texts.select("id", F.unhex(F.md5("body")).alias("hash"), F.unhex(F.sha2("body", 256)).alias("sha"))
    alone = F.col("size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return (rows.join(groups, (F.col("hash") == F.col("group_hash")) & (F.col("sha") == F.col("group_sha")), "left")
            .select(F.col("id").alias(id_col),
                    keep_id.alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: one row of each text stays, columns unchanged.

    It is a row with the greatest id; of several, also of repeated rows, any one.
    A row without an id stays only if no copy has one. Rows that share an id but
    not the text are different documents.
    """
    copies = (mark_copies(docs, id_col, text_col).filter("group_size > 1")
              .select(F.unhex("text_sha256").alias("copied"), F.col("keep_id").alias("stays")).distinct())
    rows = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), F.unhex(F.sha2(ascii_lower(docs[text_col]), 256)).alias("sha"))
    alone = rows.join(copies, F.col("sha") == F.col("copied"), "left_anti").select("row")
    chosen = (rows.join(copies, (F.col("sha") == F.col("copied")) & F.col("row")[id_col].eqNullSafe(F.col("stays")), "left_semi")
              .groupBy("sha").agg(F.first("row").alias("row")).select("row"))
    return alone.union(chosen).select("row.*")
