"""How far each load run got: requests, pages, ids and details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyscope.operators.details import decode_detail_rows
from vacancyscope.operators.listing import PAGE_KEY, distinct_listed, kept_pages, load_days
from vacancyscope.workspace import ensure_checkpoint_dir


def load_progress(loads: DataFrame, search_pages: DataFrame, details: DataFrame) -> DataFrame:
    """One row per load run, with zeros where nothing landed.

    ``requests_made`` counts every kept page, one more request for each window
    day that ended before the last page it announced, and one for each listed
    id. ``pages_landed`` counts distinct pages of any day. A detail response of a
    listed id is usable if its body is a vacancy with an id, else rejected.
    Responses that landed again count once.
    """
    ensure_checkpoint_dir(loads.sparkSession)
    # The listing serves three counts; decode the pages once.
    kept = kept_pages(loads, search_pages).checkpoint()
    by_day = kept.groupBy("load_id", "day").agg(F.count(F.lit(1)).alias("pages"), F.max("last_page").alias("last_page"))
    pages = by_day.groupBy("load_id").agg(F.sum("pages").alias("pages_kept"), F.count_if(F.col("pages") > F.col("last_page")).alias("whole_days"))
    days = load_days(loads).groupBy("load_id").agg(F.count(F.lit(1)).alias("days"))
    landed = search_pages.select(*PAGE_KEY).distinct().groupBy("load_id").agg(F.count(F.lit(1)).alias("pages_landed"))
    listed = distinct_listed(kept)
    ids = listed.groupBy("load_id").agg(F.count(F.lit(1)).alias("ids_listed"))
    responses = (details.select("fetch_seq", "load_id", "request_id", "body")
                 .join(listed, ["load_id", "request_id"], "left_semi"))
    fetched = (decode_detail_rows(responses).select("load_id", "fetch_seq", F.col("id").isNotNull().alias("usable")).distinct()
               .groupBy("load_id").agg(F.count_if("usable").alias("details_usable"), F.count_if(~F.col("usable")).alias("details_rejected")))
    found = loads.select("load_id")
    for part in (pages, days, landed, ids, fetched):
        found = found.join(part, "load_id", "left")
    found = found.fillna(0)
    requests = F.col("pages_kept") + F.col("days") - F.col("whole_days") + F.col("ids_listed")
    return found.select("load_id", requests.alias("requests_made"), "pages_landed", "pages_kept", "ids_listed",
                        "details_usable", "details_rejected")
