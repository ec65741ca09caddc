"""Pipelines with side effects: compute and store, refresh and report, load.

* ``compute_stat``: compute one statistic chosen by name and overwrite its
  stored table.  The name is checked before any Spark job runs.
* ``refresh_report``: store the full statistic, then report its top rows
  from the stored table.
* ``load_snapshot``: build one load run's snapshot from landed responses,
  quarantine its unusable detail responses beside it and replace the stored
  snapshot only once the new one is completely written.
* ``load_all_snapshots``: every load run's snapshot, one partition per run.
* ``load_keyword_set``: one snapshot over the latest load of every keyword.
* ``extend_history``: add fetched records to the stored history of vacancies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacancyscope.operators import details as det
from vacancyscope.operators import history
from vacancyscope.operators import listing
from vacancyscope.operators import reports
from vacancyscope.operators import snapshots
from vacancyscope.operators import stats
from vacancyscope.schemas import DETAILS, VACANCY, VACANCY_FIELDS
from vacancyscope.sources import store

StatBuilder = Callable[[DataFrame], DataFrame]

STAT_BUILDERS: dict[str, Callable[[DataFrame, bool], DataFrame]] = {
    store.SKILL_STAT_NAME: lambda v, strict: stats.skill_demand(v, strict=strict),
    store.SCHEDULE_STAT_NAME: lambda v, strict: stats.label_counts(v, "schedule", strict=strict),
    store.EXPERIENCE_STAT_NAME: lambda v, strict: stats.label_counts(v, "experience", strict=strict),
}


def check_stat_name(name: str) -> None:
    if name not in STAT_BUILDERS:
        raise ValueError(f"unknown statistic {name!r}; expected one of {sorted(STAT_BUILDERS)}")


def compute_stat(spark: SparkSession, vacancies: DataFrame, name: str, stats_root: str,
                 strict: bool = False) -> DataFrame:
    """Compute statistic ``name``, overwrite its stored table, return the stored rows."""
    check_stat_name(name)
    store.write_stat(STAT_BUILDERS[name](vacancies, strict), stats_root, name)
    return store.read_stat(spark, stats_root, name)


def refresh_report(spark: SparkSession, vacancies: DataFrame, name: str, stats_root: str,
                   k: int = reports.DEFAULT_K) -> DataFrame:
    """Store the full statistic ``name``, then report its top ``k`` rows."""
    return reports.top_k(compute_stat(spark, vacancies, name, stats_root), k)


def report_stored(spark: SparkSession, stats_root: str, name: str,
                  k: int = reports.DEFAULT_K) -> DataFrame:
    """Report the top ``k`` rows of a stored statistic without recomputing it."""
    check_stat_name(name)
    return reports.top_k(store.read_stat(spark, stats_root, name), k)


STAT_TAGS = {"skill": store.SKILL_STAT_NAME, "schedule": store.SCHEDULE_STAT_NAME,
             "experience": store.EXPERIENCE_STAT_NAME}


def store_all_stats(spark: SparkSession, vacancies: DataFrame, stats_root: str,
                    strict: bool = False) -> DataFrame:
    """All three statistics from one read of ``vacancies``, each stored in its own table.

    The three tables are written by one job (one partition folder per
    statistic).  Returns ``stat, keyword, count double`` read back, with
    ``stat`` one of ``skill``, ``schedule`` and ``experience``.
    """
    tag_to_name = F.create_map(*[F.lit(x) for kv in STAT_TAGS.items() for x in kv])
    combined = stats.all_stats(vacancies, strict).withColumn("stat", tag_to_name[F.col("stat")])
    store.write_all_stats(spark, combined, stats_root)
    return stored_stats(spark, stats_root)


def stored_stats(spark: SparkSession, stats_root: str) -> DataFrame:
    """The three stored statistics as ``stat, keyword, count double``."""
    name_to_tag = F.create_map(*[F.lit(x) for tag, name in STAT_TAGS.items() for x in (name, tag)])
    return (store.read_all_stats(spark, stats_root)
            .select(name_to_tag[F.col("stat")].alias("stat"), "keyword", "count"))


def check_load_id(loads: DataFrame, load_id: int) -> None:
    """Fail fast when ``load_id`` is not a known load run."""
    if not loads.where(F.col("load_id") == F.lit(load_id)).select("load_id").take(1):
        raise ValueError(f"unknown load_id {load_id}")


def load_snapshot(spark: SparkSession, loads: DataFrame, search_pages: DataFrame,
                  details: DataFrame, load_id: int, snapshot_path: str,
                  quarantine_path: str, work_dir: str | None = None,
                  check: bool = True) -> DataFrame:
    """Build and store the snapshot of load ``load_id``; returns the stored snapshot.

    The load's listed detail responses are selected once (one pass over the
    landed tables, filtered to the load) and written to ``work_dir``; the
    quarantine of unusable responses and the snapshot are both built from
    that copy.  The stored snapshot is replaced only after the new one has
    been written completely.
    """
    if check:
        check_load_id(loads, load_id)
    one = loads.where(F.col("load_id") == F.lit(load_id))
    work = (work_dir or f"{snapshot_path.rstrip('/')}.work-{uuid.uuid4().hex}").rstrip("/")
    store.write_table(listed_details(one, search_pages, details), f"{work}/responses")
    responses = spark.read.schema(DETAILS).parquet(f"{work}/responses")
    store.write_table(det.detail_rejects(responses), quarantine_path)
    usable = det.usable_details(responses.select("fetch_seq", "load_id", "request_id", "body"))
    snapshot = det.latest_per_id(usable, ("load_id", "id")).select(*VACANCY_FIELDS)
    return store.replace_table(spark, snapshot, snapshot_path, VACANCY)


def listed_details(loads: DataFrame, search_pages: DataFrame, details: DataFrame) -> DataFrame:
    """Landed detail rows (copies once, body unchanged) that each load's listing asks for."""
    listed = listing.distinct_listed(listing.kept_pages(loads, search_pages))
    # Copies collapse map-side before the join's shuffle.
    mine = (details.join(loads.select("load_id"), "load_id", "left_semi")
            .dropDuplicates(["fetch_seq"]))
    return (mine.join(listed, ["load_id", "request_id"], "left_semi")
            .select("fetch_seq", "load_id", "request_id", "fetched_at", "body"))


def listed_without_detail(loads: DataFrame, search_pages: DataFrame,
                          details: DataFrame) -> DataFrame:
    """Listed ``(load_id, request_id)`` pairs with no usable detail response in that load."""
    listed = listing.distinct_listed(listing.kept_pages(loads, search_pages))
    mine = details.join(loads.select("load_id"), "load_id", "left_semi")
    usable = det.usable_details(mine.select("fetch_seq", "load_id", "request_id", "body"))
    return listed.join(usable.select("load_id", "request_id"), ["load_id", "request_id"], "left_anti")


def load_all_snapshots(spark: SparkSession, loads: DataFrame, search_pages: DataFrame,
                       details: DataFrame, path: str) -> DataFrame:
    """Store every load run's snapshot, one partition per load run.

    Rows are rebalanced by load_id before the write: adaptive execution
    groups each load's rows into few tasks (so few files per partition)
    while splitting a load that holds most rows over many tasks, without an
    extra pass over the data.  The whole table is replaced, so rerunning adds
    no rows.
    """
    snaps = snapshots.load_snapshots(loads, search_pages, details)
    laid_out = snaps.hint("rebalance", "load_id")
    stored_schema = T.StructType([*VACANCY.fields, T.StructField("load_id", T.LongType())])
    stored = store.replace_table(spark, laid_out, path, stored_schema, partition_by=("load_id",))
    return stored.select("load_id", *VACANCY_FIELDS)


def fetch_keyword_month(spark: SparkSession, loads: DataFrame, search_service, detail_service,
                        work_dir: str, snapshot_path: str, base: str) -> DataFrame:
    """Load each given keyword's last month from a job site and replace the snapshot.

    ``loads`` holds ``load_id, keyword, as_of`` (and optionally
    ``requested_at``).  Search pages are crawled day by day, the listed
    vacancies' details are fetched once each, both are landed under
    ``work_dir``, and the snapshot at ``snapshot_path`` is replaced only
    after everything has been landed and the new snapshot written.
    """
    from vacancyscope.sources import fetch

    work = work_dir.rstrip("/")
    crawled = fetch.crawl_search_pages(spark, loads, search_service, f"{work}/search", base)
    pages = crawled.select("load_id", "day", "page", F.current_timestamp().alias("fetched_at"), "body")
    listed = listing.distinct_listed(listing.kept_pages(loads, pages))
    fetched = fetch.fetch_details(spark, listed, detail_service, f"{work}/details", base)
    details = fetched.select(F.monotonically_increasing_id().alias("fetch_seq"), "load_id", "request_id",
                             F.current_timestamp().alias("fetched_at"), "body")
    store.write_table(det.detail_rejects(details), f"{work}/quarantine")
    # A vacancy that several of the loads list is in the snapshot once.
    found = snapshots.listed_usable_details(loads, pages, details)
    snaps = det.latest_per_id(found, ("id",)).select(*VACANCY_FIELDS)
    return store.replace_table(spark, snaps, snapshot_path, VACANCY)


def load_keyword_set(spark: SparkSession, loads: DataFrame, search_pages: DataFrame, details: DataFrame,
                     snapshot_path: str, quarantine_path: str, work_dir: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """One snapshot over every keyword's latest load: each vacancy once, with the ``keywords`` that found it.

    The snapshot is stored at ``snapshot_path`` in the format ``fmt`` and
    replaces the previous one after all inputs have been read. Unusable detail
    responses go to ``quarantine_path``.
    """
    latest = snapshots.latest_load(loads, ("keyword",))
    store.write_table(listed_details(latest, search_pages, details), f"{work_dir}/responses")
    responses = spark.read.schema(DETAILS).parquet(f"{work_dir}/responses")
    store.write_table(det.detail_rejects(responses), quarantine_path)
    usable = det.usable_details(responses.select("fetch_seq", "load_id", "request_id", "body"))
    found = usable.select("id", "load_id").distinct().join(latest.select("load_id", "keyword"), "load_id")
    keywords = found.groupBy("id").agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
    snapshot = det.latest_per_id(usable).join(keywords, "id").select("id", "keywords", *VACANCY_FIELDS[1:])
    schema = T.StructType([VACANCY["id"], T.StructField("keywords", T.ArrayType(T.StringType())), *VACANCY.fields[1:]])
    return store.replace_table(spark, snapshot, snapshot_path, schema, fmt=fmt, options=options)


def extend_history(spark: SparkSession, details: DataFrame, path: str, batch: str) -> DataFrame:
    """Add a batch of detail responses to the stored history of vacancies; returns the whole history.

    Batches may come in any order and overlap; one of the same name is replaced.
    """
    seen = history.observed(details)
    store.write_table(history.sightings(seen), f"{path}/sightings/batch={batch}")
    store.write_table(history.records(seen), f"{path}/records/batch={batch}")
    return history.history(spark.read.parquet(f"{path}/sightings"), spark.read.parquet(f"{path}/records"))
