"""Distributed fetching of search pages and vacancy details.

A *service* maps a DataFrame of requests to the same rows plus a ``body``
column (null when the service returned nothing).  :func:`http_service`
calls a fetch function on executors, one request at a time per task, over
``concurrency`` partitions, so at most that many requests are in flight.

The search crawl runs in rounds, one page number per round, across every
(load, day) window at once: round 0 asks for page 0 of every day; round
``r`` asks for page ``r`` of the days whose page ``r - 1`` was usable and
whose page-0 count ``P`` is at least ``r``.  Every round's responses are
written to the landing folder through Spark's output commit protocol and the
next round is planned from what was landed, so a retried task never lands a
response twice and responses are never fetched again by recomputation.
The number of rounds is one more than the largest page count, not the
number of days.

Detail fetching is a single round over the distinct listed ids.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancyscope.functions.json import (
    page_item_ids, parse_page_wire, parsed_object, to_int, with_parsed)
from vacancyscope.functions.urls import detail_url, search_url
from vacancyscope.operators import listing
from vacancyscope.sources import store

Service = Callable[[DataFrame], DataFrame]
Fetch = Callable[[str], "str | None"]

DEFAULT_CONCURRENCY = 4


def urllib_fetch(url: str, timeout: float = 30.0) -> str | None:
    """GET ``url``; the body as text, or None for a 404.  Other errors raise."""
    request = urllib.request.Request(url, headers={"User-Agent": "vacancyscope"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        if err.code == 404:
            return None
        raise


def http_service(fetch: Fetch = urllib_fetch, concurrency: int = DEFAULT_CONCURRENCY) -> Service:
    """A service that calls ``fetch(url)`` for each request row on executors.

    Requests are spread over ``concurrency`` partitions and fetched one
    after another inside each task, which bounds the requests in flight.
    A raising ``fetch`` fails the task (and, after Spark's retries, the job).
    """
    if concurrency <= 0:
        raise ValueError("concurrency must be positive")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = [fetch(url) for url in pdf["url"]]
            yield pdf.assign(body=pd.Series(bodies, index=pdf.index, dtype="object"))

    def serve(requests: DataFrame) -> DataFrame:
        schema = T.StructType([*requests.schema.fields, T.StructField("body", T.StringType())])
        return requests.repartition(concurrency).mapInPandas(call, schema)

    return serve


_ROUND_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _land(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    store.write_table(responses.select(*[f.name for f in _ROUND_SCHEMA.fields]), path)
    return spark.read.schema(_ROUND_SCHEMA).parquet(path)


def crawl_search_pages(spark: SparkSession, loads: DataFrame, service: Service,
                       landing: str, base: str) -> DataFrame:
    """Crawl every window day of every load; returns the requests made.

    Columns: ``load_id, day, page, body, usable``.  Landed responses stay in
    ``landing/round=<r>``.
    """
    windows = (listing.load_days(loads).join(loads.select("load_id", "keyword"), "load_id"))
    requests = windows.withColumn("page", F.lit(0))
    landed = []
    round_no = 0
    while True:
        with_url = requests.withColumn("url", search_url(base, F.col("keyword"), F.col("day"),
                                                         F.col("page")))
        got = _land(spark, service(with_url), f"{landing}/round={round_no}")
        decoded = with_parsed(got, parse_page_wire(F.col("body"))).select(
            "load_id", "day", "page", "body",
            F.coalesce(F.when(parsed_object(F.col("body"), F.col("_w")),
                              F.size(page_item_ids(F.col("_w"))) > 0), F.lit(False)).alias("usable"),
            F.when(parsed_object(F.col("body"), F.col("_w")), to_int(F.col("_w")["pages"])).alias("_pages"))
        landed.append(decoded.drop("_pages"))
        if round_no == 0:
            limits = decoded.select("load_id", "day", F.greatest(F.coalesce("_pages", F.lit(0)), F.lit(0))
                                    .alias("_last"))
            last_pages = limits
        round_no += 1
        following = (decoded.where("usable").select("load_id", "day")
                     .join(last_pages.where(F.col("_last") >= F.lit(round_no)), ["load_id", "day"])
                     .join(windows, ["load_id", "day"])
                     .select("load_id", "keyword", "day", F.lit(round_no).alias("page")))
        if not following.take(1):
            break
        requests = following
    out = landed[0]
    for part in landed[1:]:
        out = out.unionByName(part)
    return out


def fetch_details(spark: SparkSession, requests: DataFrame, service: Service,
                  landing: str, base: str) -> DataFrame:
    """Fetch each distinct ``(load_id, request_id)`` once; returns ``load_id, request_id, body``."""
    distinct = requests.select("load_id", "request_id").distinct()
    with_url = distinct.withColumn("url", detail_url(base, F.col("request_id")))
    schema = T.StructType([T.StructField("load_id", T.LongType()),
                           T.StructField("request_id", T.LongType()),
                           T.StructField("body", T.StringType())])
    store.write_table(service(with_url).select("load_id", "request_id", "body"), landing)
    return spark.read.schema(schema).parquet(landing)
