"""The history of every vacancy: each version of its record, and when it held.

What is stored grows by appending: *sightings* (which record a fetch returned)
and the *records* themselves. Versions follow from the sightings in the order of
their fetch numbers, so batches may arrive in any order, late or twice, and the
history is the same as if all had come at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.operators.details import usable_details
from vacancyscope.schemas import VACANCY_FIELDS

CONTENT = [field for field in VACANCY_FIELDS if field != "id"]


def observed(details: DataFrame) -> DataFrame:
    """Usable detail responses with ``print``, a digest of the record that tells different contents apart."""
    usable = usable_details(details.select("fetch_seq", "fetched_at", "body"), ["fetch_seq", "fetched_at"])
    # JSON text keeps null, missing and empty lists apart and has one form for each record.
    return usable.withColumn("print", F.unhex(F.sha2(F.to_json(F.struct(*CONTENT)), 256)))


def sightings(seen: DataFrame) -> DataFrame:
    return seen.select("id", "fetch_seq", "fetched_at", "print").dropDuplicates(["fetch_seq"])


def records(seen: DataFrame) -> DataFrame:
    return seen.select("id", "print", *CONTENT).dropDuplicates(["id", "print"])


def versions(seen: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to, print``: each longest run of fetches with equal records."""
    by_fetch = Window.partitionBy("id").orderBy("fetch_seq")
    starts = (seen.withColumn("_before", F.lag("print").over(by_fetch))
              .filter(~F.col("_before").eqNullSafe(F.col("print"))))
    return starts.select("id", F.row_number().over(by_fetch).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(by_fetch).alias("valid_to"), "print")


def history(seen: DataFrame, contents: DataFrame) -> DataFrame:
    """The versions of every vacancy with their records, from stored sightings and records (copies allowed)."""
    return (versions(sightings(seen)).join(records(contents), ["id", "print"])
            .select("id", "version", "valid_from", "valid_to", *CONTENT))
