"""Decoding detail responses and keeping the latest record per vacancy.

A detail response is usable when its body is a JSON object whose ``id`` is
an integer (quoted or bare).  Null bodies, text that is not a JSON object
and objects without a readable id are quarantined instead, with a reason.
Because unusable responses never reach the snapshot, an earlier good
version of a vacancy survives a later failed fetch.

Per vacancy id the response with the highest ``fetch_seq`` wins.  This is a
``row_number() == 1`` window, which Spark plans with a partial group limit
before the shuffle, so repeated fetches of one id are cut down inside each
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.functions.json import (
    is_json_object, parse_vacancy_wire, parsed_object, vacancy_from_wire, with_parsed)
from vacancyscope.schemas import VACANCY_FIELDS

META = ["fetch_seq", "load_id", "request_id"]


def decode_detail_rows(details: DataFrame, keep: Sequence[str] = META) -> DataFrame:
    """Typed vacancy columns for every detail row (no filtering).

    Keeps the ``keep`` columns and the body, followed by the vacancy fields.
    ``id`` is null unless the body is a complete JSON object with an integer id.
    """
    parsed = with_parsed(details.select(*keep, "body"), parse_vacancy_wire(F.col("body")))
    wire = F.col("_w")
    fields = F.when(parsed_object(F.col("body"), wire), F.struct(*vacancy_from_wire(wire)))
    return parsed.select(*keep, "body", fields.alias("_v")).select(
        *keep, "body", *[F.col("_v")[f].alias(f) for f in VACANCY_FIELDS])


def usable_details(details: DataFrame, keep: Sequence[str] = META) -> DataFrame:
    """Decoded detail rows whose body has an integer id (copies not removed)."""
    return decode_detail_rows(details, keep).where(F.col("id").isNotNull()).drop("body")


def decode_details(details: DataFrame) -> DataFrame:
    """One decoded row per distinct usable ``fetch_seq``."""
    return usable_details(details).dropDuplicates(["fetch_seq"])


def detail_rejects(details: DataFrame) -> DataFrame:
    """``fetch_seq, load_id, request_id, reason`` for every unusable response.

    ``reason`` is ``'null'`` (no body), ``'undecodable'`` (not a JSON object)
    or ``'no_id'`` (an object without an integer id).
    """
    rows = decode_detail_rows(details.select(*META, "body"), META).where(F.col("id").isNull())
    reason = (F.when(F.col("body").isNull(), F.lit("null"))
              .when(~is_json_object(F.col("body")), F.lit("undecodable"))
              .otherwise(F.lit("no_id")))
    return rows.select(*META, reason.alias("reason")).dropDuplicates(["fetch_seq"])


def detail_id_mismatches(details: DataFrame) -> DataFrame:
    """Usable responses whose record id differs from the id requested."""
    return (usable_details(details.select(*META, "body"))
            .where(F.col("id") != F.col("request_id"))
            .select(*META, F.col("id").alias("body_id"))
            .dropDuplicates(["fetch_seq"]))


def latest_per_id(records: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Keep the row with the highest ``fetch_seq`` for each ``keys`` value."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetch_seq").desc())
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_detail_per_id(details: DataFrame) -> DataFrame:
    """``fetch_seq`` plus the vacancy fields of each id's latest usable response."""
    usable = usable_details(details.select(*META, "body"), ["fetch_seq"])
    return latest_per_id(usable).select("fetch_seq", *VACANCY_FIELDS)


def merge_latest(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of detail responses into a latest-per-id snapshot.

    ``base`` has ``fetch_seq`` plus the vacancy fields.  A usable batch row
    replaces the base row of its id only when its ``fetch_seq`` is higher;
    new ids are inserted, untouched ids stay, unusable rows change nothing.
    Merging the same batch again gives the same snapshot.
    """
    newer = latest_detail_per_id(batch)
    return latest_per_id(base.select("fetch_seq", *VACANCY_FIELDS).unionByName(newer))
