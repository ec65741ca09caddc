"""From landed search responses to the vacancy ids a load lists.

For every load and every day of its window the loader reads page 0, takes
its ``pages`` value ``P`` and reads pages 1..P in order, stopping at the
first page that is missing, undecodable or empty.  Pages landed beyond that
point (or beyond ``P``) are never used.  Re-landed copies of a page are
identical, so each (load_id, day, page) counts once.

The cut-off is one window over (load_id, day) ordered by page: among the
distinct usable pages, a page is kept when its number equals its row number
minus one, which holds exactly for the unbroken run that starts at page 0.
Pages are decoded before any shuffle, so only ids (not JSON text) cross the
network, and copies are collapsed by partial aggregation before the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.functions.dates import window_days
from vacancyscope.functions.json import (
    page_item_ids, parse_page_wire, parsed_object, to_int, with_parsed)
from vacancyscope.functions.urls import detail_url, search_url

PAGE_KEY = ["load_id", "day", "page"]


def day_windows(loads: DataFrame) -> DataFrame:
    """``load_id, date_from, date_to``: one row per day a load searches."""
    return (loads.select("load_id", F.explode(window_days(F.col("as_of"))).alias("date_from"))
            .withColumn("date_to", F.date_add("date_from", 1)))


def load_days(loads: DataFrame) -> DataFrame:
    """``load_id, day`` for every window day of every load."""
    return day_windows(loads).select("load_id", F.col("date_from").alias("day"))


def decode_pages(search_pages: DataFrame) -> DataFrame:
    """Decode page bodies (without de-duplication).

    Adds ``decoded`` (the body is a JSON object), ``pages``, ``found`` and
    ``item_ids`` (``array<bigint>``, null elements for non-integer ids, null
    when ``items`` is absent), and ``usable`` (decoded with non-empty items).
    """
    parsed = with_parsed(search_pages, parse_page_wire(F.col("body")))
    wire = F.col("_w")
    decoded = parsed_object(F.col("body"), wire)
    items = F.when(decoded, page_item_ids(wire))
    return parsed.select(
        *[c for c in search_pages.columns if c not in ("body", "pages", "found")],
        decoded.alias("decoded"),
        F.when(decoded, to_int(wire["pages"])).alias("pages"),
        F.when(decoded, to_int(wire["found"])).alias("found"),
        items.alias("item_ids"),
        F.coalesce(F.size(items) > 0, F.lit(False)).alias("usable"),
    )


def decoded_search_pages(search_pages: DataFrame) -> DataFrame:
    """One decoded row per distinct (load_id, day, page)."""
    return (decode_pages(search_pages.select(*PAGE_KEY, "body"))
            .dropDuplicates(PAGE_KEY)
            .select(*PAGE_KEY, "decoded", "pages", "found", "item_ids"))


def search_page_rejects(search_pages: DataFrame) -> DataFrame:
    """Landed responses with a missing body or no decodable items array.

    ``reason`` is ``'null'`` for a null body and ``'undecodable'`` otherwise.
    A decodable page with an empty ``items`` array is not a reject.
    """
    decoded = decode_pages(search_pages.select(*PAGE_KEY, "body",
                                               F.col("body").isNull().alias("no_body")))
    reason = (F.when(F.col("no_body"), F.lit("null"))
              .when(~F.col("decoded") | F.col("item_ids").isNull(), F.lit("undecodable")))
    return (decoded.select(*PAGE_KEY, reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(PAGE_KEY))


def kept_pages(loads: DataFrame, search_pages: DataFrame) -> DataFrame:
    """The pages each load reads before its per-day stop.

    Returns ``load_id, day, page, item_ids`` with one row per kept page, and
    ``last_page``, the last one that the day's page 0 allows.
    Re-landed copies are removed first, with map-side partial aggregation,
    so even a page landed a huge number of times reaches the window once.
    """
    usable = (decode_pages(search_pages.select(*PAGE_KEY, "body"))
              .where(F.col("usable") & (F.col("page") >= 0))
              .select(*PAGE_KEY, "pages", "item_ids")
              .dropDuplicates(PAGE_KEY))
    in_window = usable.join(load_days(loads), ["load_id", "day"], "left_semi")
    by_page = Window.partitionBy("load_id", "day").orderBy("page")
    ranked = in_window.select(
        "*",
        F.row_number().over(by_page).alias("_rank"),
        F.first("pages").over(by_page).alias("_last"),
    )
    last = F.greatest(F.coalesce(F.col("_last"), F.lit(0)), F.lit(0))
    return (ranked.where((F.col("page") == F.col("_rank") - 1) & (F.col("page") <= last))
            .select(*PAGE_KEY, "item_ids", last.alias("last_page")))


def page_cutoff(loads: DataFrame, search_pages: DataFrame) -> DataFrame:
    """``load_id, day, page, items``: each kept page and its item count."""
    return kept_pages(loads, search_pages).select(
        *PAGE_KEY, F.size("item_ids").cast("int").alias("items"))


def listed_ids(kept: DataFrame) -> DataFrame:
    """One row per integer item id of a kept page, repeats kept.

    Returns ``load_id, day, page, position, request_id``; ``position`` is the
    zero-based place in the page's items.
    """
    return (kept.select(*PAGE_KEY, F.posexplode("item_ids").alias("position", "request_id"))
            .where(F.col("request_id").isNotNull())
            .select(*PAGE_KEY, F.col("position").cast("int").alias("position"), "request_id"))


def distinct_listed(kept: DataFrame) -> DataFrame:
    """``load_id, request_id``: each vacancy a load lists, once."""
    return listed_ids(kept).select("load_id", "request_id").distinct()


def load_day_summary(loads: DataFrame, kept: DataFrame) -> DataFrame:
    """Per load and window day: pages kept, ids listed, distinct ids listed.

    Days with no landed or kept page give zeros.
    """
    per_page = kept.select("load_id", "day", F.size(F.filter("item_ids", lambda x: x.isNotNull()))
                           .alias("n"))
    pages = per_page.groupBy("load_id", "day").agg(
        F.count(F.lit(1)).alias("pages_kept"), F.sum("n").alias("listed"))
    distinct = (listed_ids(kept).groupBy("load_id", "day")
                .agg(F.count_distinct("request_id").alias("distinct_listed")))
    zero = F.lit(0).cast("bigint")
    return (load_days(loads).join(pages, ["load_id", "day"], "left")
            .join(distinct, ["load_id", "day"], "left")
            .select("load_id", "day",
                    F.coalesce("pages_kept", zero).alias("pages_kept"),
                    F.coalesce(F.col("listed").cast("bigint"), zero).alias("listed"),
                    F.coalesce("distinct_listed", zero).alias("distinct_listed")))


def repeated_listings(kept: DataFrame) -> DataFrame:
    """Vacancies listed more than once by a load: ``times`` and distinct ``days``."""
    return (listed_ids(kept).groupBy("load_id", "request_id")
            .agg(F.count(F.lit(1)).alias("times"), F.count_distinct("day").alias("days"))
            .where(F.col("times") > 1))


def search_request_urls(loads: DataFrame, search_pages: DataFrame, base: str) -> DataFrame:
    """The search address of every landed (load, window day, page)."""
    requested = search_pages.select(*PAGE_KEY).distinct()
    days = load_days(loads).join(loads.select("load_id", "keyword"), "load_id")
    return (requested.join(days, ["load_id", "day"])
            .select(*PAGE_KEY, search_url(base, F.col("keyword"), F.col("day"), F.col("page"))
                    .alias("url")))


def detail_request_urls(kept: DataFrame, base: str) -> DataFrame:
    """The detail address of every distinct vacancy each load lists."""
    return distinct_listed(kept).select(
        "load_id", "request_id", detail_url(base, F.col("request_id")).alias("url"))
