"""Vacancy snapshots built from landed search pages and detail responses.

The snapshot of a load run is every vacancy its kept pages list, in the
version of its latest usable detail response fetched by that same run.  The
listing check is by requested id; the winner per vacancy is chosen by the id
inside the response.  Building all runs at once is the same plan keyed by
(load_id, id), so one job serves any number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.operators.details import latest_per_id, usable_details
from vacancyscope.operators.listing import distinct_listed, kept_pages
from vacancyscope.schemas import VACANCY_FIELDS


def listed_usable_details(loads: DataFrame, search_pages: DataFrame,
                          details: DataFrame) -> DataFrame:
    """Usable detail responses of each load for the ids that load lists.

    Details are first restricted to the given loads, so a filter on
    ``loads`` (one load run, or each keyword's latest) reaches the details
    scan instead of being lost behind the listing's unnest.
    """
    listed = distinct_listed(kept_pages(loads, search_pages))
    mine = details.join(loads.select("load_id"), "load_id", "left_semi")
    usable = usable_details(mine.select("fetch_seq", "load_id", "request_id", "body"))
    return usable.join(listed, ["load_id", "request_id"], "left_semi")


def load_snapshots(loads: DataFrame, search_pages: DataFrame, details: DataFrame) -> DataFrame:
    """``load_id`` plus the vacancy fields: the snapshot of every load in ``loads``."""
    candidates = listed_usable_details(loads, search_pages, details)
    return latest_per_id(candidates, ("load_id", "id")).select("load_id", *VACANCY_FIELDS)


def latest_load(loads: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The most recently requested load (per ``by`` group); ties by greater load_id."""
    order = [F.col("requested_at").desc(), F.col("load_id").desc()]
    if not by:
        return loads.orderBy(*order).limit(1)
    w = Window.partitionBy(*by).orderBy(*order)
    return loads.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def snapshot_of(loads: DataFrame, search_pages: DataFrame, details: DataFrame,
                load_id: int) -> DataFrame:
    """The snapshot of one load run (vacancy fields only)."""
    one = loads.where(F.col("load_id") == F.lit(load_id))
    return load_snapshots(one, search_pages, details).select(*VACANCY_FIELDS)
