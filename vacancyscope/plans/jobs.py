"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``vacancies``,
``loads``, ``search_pages`` and ``details`` (one Parquet dataset each) and
returns a DataFrame.  Jobs that store results write under a fresh folder of
the session's shared store (see :mod:`vacancyscope.workspace`).

Parameters that a job needs but the tables do not fix have defaults here:
the job site's base address, the load run to build (the most recently
requested one) and the statistic name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyscope.operators import details as det
from vacancyscope.operators import impute
from vacancyscope.operators import listing
from vacancyscope.operators import market
from vacancyscope.operators import progress
from vacancyscope.operators import related
from vacancyscope.operators import reports
from vacancyscope.operators import sketches
from vacancyscope.operators import snapshots
from vacancyscope.operators import stats
from vacancyscope.operators import text_skills
from vacancyscope.plans import pipelines
from vacancyscope.schemas import VACANCY_FIELDS
from vacancyscope.sources import store
from vacancyscope.sources import tables
from vacancyscope.sources import upserts
from vacancyscope.streaming import ingest as stream_ingest
from vacancyscope.streaming import sources as stream_sources
from vacancyscope.streaming import stats as stream_stats
from vacancyscope.workspace import new_run_dir

# Base address of the job site's API in request URLs.
DEFAULT_BASE_URL = "https://api.example.org"


def _stats_root(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job) + "/stats"


# --- statistics over the stored vacancies -------------------------------------------

def compute_skill_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store skill demand; returns the full stored statistic."""
    vac = tables.read_vacancies(spark, tables_dir)
    return pipelines.compute_stat(spark, vac, store.SKILL_STAT_NAME,
                                  _stats_root(spark, "compute_skill_stat"))


def compute_schedule_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store vacancies per schedule label."""
    vac = tables.read_vacancies(spark, tables_dir)
    return pipelines.compute_stat(spark, vac, store.SCHEDULE_STAT_NAME,
                                  _stats_root(spark, "compute_schedule_stat"))


def compute_experience_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store vacancies per experience label."""
    vac = tables.read_vacancies(spark, tables_dir)
    return pipelines.compute_stat(spark, vac, store.EXPERIENCE_STAT_NAME,
                                  _stats_root(spark, "compute_experience_stat"))


def compute_stat_by_name(spark: SparkSession, tables_dir: str,
                         name: str = store.SKILL_STAT_NAME) -> DataFrame:
    """Compute and store the statistic called ``name``; counts as doubles."""
    pipelines.check_stat_name(name)
    vac = tables.read_vacancies(spark, tables_dir)
    stored = pipelines.compute_stat(spark, vac, name, _stats_root(spark, "compute_stat_by_name"))
    return stored.select("keyword", F.col("count").cast("double").alias("count"))


def all_stats_one_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three statistics from one read of the vacancies, each stored separately."""
    vac = tables.read_vacancies(spark, tables_dir)
    return pipelines.store_all_stats(spark, vac, _stats_root(spark, "all_stats_one_scan"))


def skill_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per named skill element: vacancy id, list position and skill name."""
    return stats.skill_mentions(tables.read_vacancies(spark, tables_dir))


def skill_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of each exact skill name over all vacancies, repeats counted."""
    return stats.skill_mention_counts(tables.read_vacancies(spark, tables_dir))


def skill_denominator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of vacancies that carry a skill list (empty lists included)."""
    return stats.skill_denominator(tables.read_vacancies(spark, tables_dir))


def schedule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vacancy's schedule name, for vacancies that have one."""
    return stats.label_values(tables.read_vacancies(spark, tables_dir), "schedule")


def strict_label_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present labels without a name, which strict statistics refuse."""
    return stats.strict_label_violations(tables.read_vacancies(spark, tables_dir))


# --- reports --------------------------------------------------------------------------

def _refresh_report(spark: SparkSession, tables_dir: str, name: str, job: str) -> DataFrame:
    vac = tables.read_vacancies(spark, tables_dir)
    return pipelines.refresh_report(spark, vac, name, _stats_root(spark, job))


def skill_stat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the skill statistic, then report the 50 most demanded skills."""
    return _refresh_report(spark, tables_dir, store.SKILL_STAT_NAME, "skill_stat_report")


def schedule_stat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the schedule statistic, then report the 50 most frequent schedules."""
    return _refresh_report(spark, tables_dir, store.SCHEDULE_STAT_NAME, "schedule_stat_report")


def experience_stat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the experience statistic, then report the 50 most frequent levels."""
    return _refresh_report(spark, tables_dir, store.EXPERIENCE_STAT_NAME, "experience_stat_report")


def schedule_report_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule report with each row's share of the reported total."""
    return reports.with_share(schedule_stat_report(spark, tables_dir))


def experience_report_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experience report with each row's share of the reported total."""
    return reports.with_share(experience_stat_report(spark, tables_dir))


def reports_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three reports as JSON objects, tagged by report.

    The statistics come from one read of the vacancies and are stored; each
    report is the top of its stored table.
    """
    stored = pipelines.store_all_stats(spark, tables.read_vacancies(spark, tables_dir),
                                       _stats_root(spark, "reports_as_json"))
    # Label counts are whole numbers and are encoded as JSON integers.
    typed = stored.select("stat", "keyword", F.when(F.col("stat") == "skill", F.col("count"))
                          .alias("_demand"), F.col("count").cast("bigint").alias("_n"))
    ranked = reports.top_k(stored, reports.DEFAULT_K, ["stat"]).select("stat", "rank", "keyword")
    joined = ranked.join(typed, ["stat", "keyword"])
    skill = joined.where(F.col("stat") == "skill").select(
        "stat", "rank", "keyword", F.col("_demand").alias("count"))
    labels = joined.where(F.col("stat") != "skill").select(
        "stat", "rank", "keyword", F.col("_n").alias("count"))
    return (reports.as_json(skill).unionByName(reports.as_json(labels))
            .select(F.col("stat").alias("report"), "rank", "json"))


def stat_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each statistic in its own table and read all three back."""
    vac = tables.read_vacancies(spark, tables_dir)
    return pipelines.store_all_stats(spark, vac, _stats_root(spark, "stat_store_roundtrip"))


def vacancy_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the vacancy documents to a new store location and read them back."""
    path = new_run_dir(spark, "vacancy_store_roundtrip") + "/vacancies"
    store.write_vacancies(tables.read_vacancies(spark, tables_dir), path)
    return store.read_vacancies(spark, path)


# --- landed search pages --------------------------------------------------------------

def _loads_pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_loads(spark, tables_dir), tables.read_search_pages(spark, tables_dir)


def day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar-month window of days each load run searches."""
    return listing.day_windows(tables.read_loads(spark, tables_dir))


def decode_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed search response decoded: page count, result count, item ids."""
    return listing.decoded_search_pages(tables.read_search_pages(spark, tables_dir))


def search_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search responses with no body or no decodable items array."""
    return listing.search_page_rejects(tables.read_search_pages(spark, tables_dir))


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages each load keeps per window day under the loader's stop rule."""
    return listing.page_cutoff(*_loads_pages(spark, tables_dir))


def listed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vacancy id listed on a kept page, repeats kept."""
    return listing.listed_ids(listing.kept_pages(*_loads_pages(spark, tables_dir)))


def load_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and window day: pages kept, ids listed and distinct ids listed."""
    loads, pages = _loads_pages(spark, tables_dir)
    return listing.load_day_summary(loads, listing.kept_pages(loads, pages))


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies a load lists more than once, with how often and on how many days."""
    return listing.repeated_listings(listing.kept_pages(*_loads_pages(spark, tables_dir)))


def search_request_urls(spark: SparkSession, tables_dir: str,
                        base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The search request address of every landed page on a window day."""
    loads, pages = _loads_pages(spark, tables_dir)
    return listing.search_request_urls(loads, pages, base)


def detail_request_urls(spark: SparkSession, tables_dir: str,
                        base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The detail request address of every distinct vacancy each load lists."""
    return listing.detail_request_urls(listing.kept_pages(*_loads_pages(spark, tables_dir)), base)


# --- landed detail responses ----------------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.read_loads(spark, tables_dir), tables.read_search_pages(spark, tables_dir),
            tables.read_details(spark, tables_dir))


def decode_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vacancy records of the usable detail responses.

    Unusable responses go to a quarantine table written beside the run.
    """
    details = tables.read_details(spark, tables_dir)
    store.write_table(det.detail_rejects(details),
                      new_run_dir(spark, "decode_details") + "/quarantine")
    return det.decode_details(details)


def detail_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable detail responses whose record id differs from the id requested."""
    return det.detail_id_mismatches(tables.read_details(spark, tables_dir))


def latest_detail_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable detail record of each vacancy id over all load runs."""
    return det.latest_detail_per_id(tables.read_details(spark, tables_dir))


def listed_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed detail responses each load's kept listing asks for."""
    return pipelines.listed_details(*_landed(spark, tables_dir))


def listed_without_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed vacancies of each load with no usable detail response in that load."""
    return pipelines.listed_without_detail(*_landed(spark, tables_dir))


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed detail responses of each load that cannot become snapshot rows."""
    listed = pipelines.listed_details(*_landed(spark, tables_dir))
    path = new_run_dir(spark, "load_rejects") + "/quarantine"
    store.write_table(det.detail_rejects(listed), path)
    return spark.read.parquet(path)


def merge_new_details(spark: SparkSession, tables_dir: str, cut: int | None = None) -> DataFrame:
    """Store the latest-per-id snapshot of fetches up to ``cut``, then merge the rest.

    Without ``cut``, the median fetch sequence number splits the table.
    """
    details = tables.read_details(spark, tables_dir)
    if cut is None:
        row = details.agg(F.percentile_approx("fetch_seq", 0.5).alias("cut")).first()
        cut = row["cut"] if row is not None and row["cut"] is not None else 0
    path = new_run_dir(spark, "merge_new_details") + "/latest"
    older = F.col("fetch_seq") <= F.lit(cut)
    for batch, part in enumerate((details.where(older), details.where(~older))):
        upserts.append_changes(det.latest_detail_per_id(part), path, batch, stream_ingest.LATEST_SCHEMA, ("id",))
    return stream_ingest.read_latest(spark, path)


def vacancy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each vacancy's record and when it held, stored load by load in two batches."""
    details = tables.read_details(spark, tables_dir)
    middle = details.agg(F.percentile_approx("fetch_seq", 0.5)).first()[0] or 0
    path = new_run_dir(spark, "vacancy_history")
    earlier = F.col("fetch_seq") <= F.lit(middle)
    pipelines.extend_history(spark, details.where(earlier), path, "earlier")
    return pipelines.extend_history(spark, details.where(~earlier), path, "later")


# --- snapshots and per-load statistics ------------------------------------------------


def _latest_load_id(loads: DataFrame) -> int:
    row = snapshots.latest_load(loads).select("load_id").first()
    if row is None:
        raise ValueError("no load runs")
    return row["load_id"]


def load_keyword_month(spark: SparkSession, tables_dir: str, load_id: int | None = None) -> DataFrame:
    """Build and store one load run's snapshot (by default the latest requested run)."""
    loads, pages, details = _landed(spark, tables_dir)
    run = new_run_dir(spark, "load_keyword_month")
    if load_id is None:
        # The latest load is known to exist, so no separate check is needed.
        return pipelines.load_snapshot(spark, loads, pages, details, _latest_load_id(loads),
                                       run + "/snapshot", run + "/quarantine", run + "/work", check=False)
    return pipelines.load_snapshot(spark, loads, pages, details, load_id,
                                   run + "/snapshot", run + "/quarantine", run + "/work")


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot the store holds after all load runs: the latest run's alone."""
    return load_keyword_month(spark, tables_dir, None)


def load_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the snapshot of every load run, one partition per run."""
    path = new_run_dir(spark, "load_all_runs") + "/snapshots"
    return pipelines.load_all_snapshots(spark, *_landed(spark, tables_dir), path)


def load_keyword_set(spark: SparkSession, tables_dir: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Store one snapshot over every keyword's latest load, in the format and at the path given."""
    run = new_run_dir(spark, "load_keyword_set")
    return pipelines.load_keyword_set(spark, *_landed(spark, tables_dir), path or run + "/snapshot", run + "/quarantine",
                                      run + "/work", fmt)


def _all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.load_snapshots(*_landed(spark, tables_dir))


def skill_demand_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill demand over each load run's own snapshot, all runs in one job."""
    return stats.skill_demand(_all_snapshots(spark, tables_dir), ["load_id"])


def schedule_counts_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies per schedule name in each load run's snapshot."""
    return stats.label_counts(_all_snapshots(spark, tables_dir), "schedule", ["load_id"])


def experience_counts_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies per experience name in each load run's snapshot."""
    return stats.label_counts(_all_snapshots(spark, tables_dir), "experience", ["load_id"])


def skill_report_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most demanded skills of each load run's snapshot."""
    demand = stats.skill_demand(_all_snapshots(spark, tables_dir), ["load_id"])
    return reports.top_k(demand, reports.DEFAULT_K, ["load_id"])


def skill_demand_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill demand per search keyword, over its most recently requested load."""
    loads, pages, details = _landed(spark, tables_dir)
    latest = snapshots.latest_load(loads, ("keyword",))
    snaps = snapshots.load_snapshots(latest, pages, details)
    demand = stats.skill_demand(snaps, ["load_id"])
    return (demand.join(latest.select("load_id", F.col("keyword").alias("search_keyword")), "load_id")
            .select("search_keyword", "keyword", "count"))


def _keyword_month_report(spark: SparkSession, tables_dir: str, name: str,
                          load_id: int | None) -> DataFrame:
    snapshot = load_keyword_month(spark, tables_dir, load_id)
    return pipelines.refresh_report(spark, snapshot, name, _stats_root(spark, "keyword_month_report"))


def keyword_month_skill_report(spark: SparkSession, tables_dir: str,
                               load_id: int | None = None) -> DataFrame:
    """Load a keyword's month, store its skill demand and report the top 50."""
    return _keyword_month_report(spark, tables_dir, store.SKILL_STAT_NAME, load_id)


def keyword_month_schedule_report(spark: SparkSession, tables_dir: str,
                                  load_id: int | None = None) -> DataFrame:
    """Load a keyword's month, store its schedule counts and report the top 50."""
    return _keyword_month_report(spark, tables_dir, store.SCHEDULE_STAT_NAME, load_id)


def keyword_month_experience_report(spark: SparkSession, tables_dir: str,
                                    load_id: int | None = None) -> DataFrame:
    """Load a keyword's month, store its experience counts and report the top 50."""
    return _keyword_month_report(spark, tables_dir, store.EXPERIENCE_STAT_NAME, load_id)


# --- what skills go together, pay and are named in texts ---------------------------------

def skills_in_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skills that each vacancy names in its title or description, listed or not."""
    vac = tables.read_vacancies(spark, tables_dir)
    path = new_run_dir(spark, "skills_in_text") + "/vocabulary"
    store.write_table(text_skills.vocabulary(vac), path)
    return text_skills.skills_in_text(vac, spark.read.parquet(path))


def related_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each skill accompanies every other, against chance."""
    return related.related_skills(tables.read_vacancies(spark, tables_dir))


def salary_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store median salary bounds per skill, schedule and experience level."""
    found = related.salary_stat(tables.read_vacancies(spark, tables_dir))
    return store.replace_table(spark, found, _stats_root(spark, "salary_stat") + "/salary", found.schema)


def employer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employer's vacancies, share of the market, number of places and most demanded skills."""
    return market.employer_profile(tables.read_vacancies(spark, tables_dir))


def skill_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each skill's demand month by month, with its change from the month before."""
    return market.skill_trend(tables.read_vacancies(spark, tables_dir))


def load_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests made, pages landed and kept, ids listed, details usable and rejected, for every load run."""
    return progress.load_progress(*_landed(spark, tables_dir))


# --- approximate statistics ------------------------------------------------------------

def approx_distinct_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate (HyperLogLog++) of the number of distinct skill names."""
    return sketches.approx_distinct_skills(tables.read_vacancies(spark, tables_dir))


def approx_distinct_listed_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and day with a kept page, an estimate of the distinct ids listed."""
    return sketches.approx_distinct_listed_per_day(listing.kept_pages(*_loads_pages(spark, tables_dir)))


def approx_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min sketch estimates of skill demand for every skill name present."""
    return sketches.approx_skill_demand(tables.read_vacancies(spark, tables_dir))


def approx_skill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 50 skills from sketch candidates recounted exactly."""
    return sketches.approx_skill_report(tables.read_vacancies(spark, tables_dir))


# --- continuous versions ----------------------------------------------------------------

def _stream_run(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def stream_skill_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the skill statistic stream over the landed vacancies; returns the stored statistic."""
    run = _stream_run(spark, "stream_skill_stat")
    vac = stream_sources.read_table_stream(spark, tables_dir, "vacancies")
    stream_sources.run_until_caught_up(
        stream_stats.start_skill_stat(spark, vac, run + "/stats", run + "/checkpoint"))
    return store.read_stat(spark, run + "/stats", store.SKILL_STAT_NAME)


def stream_schedule_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the schedule statistic stream over the landed vacancies; returns the stored statistic."""
    run = _stream_run(spark, "stream_schedule_stat")
    vac = stream_sources.read_table_stream(spark, tables_dir, "vacancies")
    stream_sources.run_until_caught_up(
        stream_stats.start_label_stat(spark, vac, "schedule", run + "/stats", run + "/checkpoint"))
    return store.read_stat(spark, run + "/stats", store.SCHEDULE_STAT_NAME)


def stream_experience_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the experience statistic stream over the landed vacancies; returns the stored statistic."""
    run = _stream_run(spark, "stream_experience_stat")
    vac = stream_sources.read_table_stream(spark, tables_dir, "vacancies")
    stream_sources.run_until_caught_up(
        stream_stats.start_label_stat(spark, vac, "experience", run + "/stats", run + "/checkpoint"))
    return store.read_stat(spark, run + "/stats", store.EXPERIENCE_STAT_NAME)


def stream_search_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable search responses as they land; returns the quarantine table."""
    run = _stream_run(spark, "stream_search_page_rejects")
    pages = stream_sources.read_table_stream(spark, tables_dir, "search_pages")
    stream_sources.run_until_caught_up(
        stream_ingest.start_search_page_rejects(pages, run + "/quarantine", run + "/checkpoint"))
    return spark.read.parquet(run + "/quarantine")


def stream_detail_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unusable detail responses as they land; returns the quarantine table."""
    run = _stream_run(spark, "stream_detail_rejects")
    details = stream_sources.read_table_stream(spark, tables_dir, "details")
    stream_sources.run_until_caught_up(
        stream_ingest.start_detail_rejects(details, run + "/quarantine", run + "/checkpoint"))
    return spark.read.parquet(run + "/quarantine")


def stream_listed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn landed search pages into listed ids as they land; returns the listing table."""
    run = _stream_run(spark, "stream_listed_ids")
    loads = tables.read_loads(spark, tables_dir)
    pages = stream_sources.read_table_stream(spark, tables_dir, "search_pages")
    stream_sources.run_until_caught_up(
        stream_ingest.start_listed_ids(pages, run + "/listed", run + "/checkpoint"))
    return stream_ingest.read_listed_ids(spark, run + "/listed", loads)


def stream_detail_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert landed detail responses into a latest-per-id table; returns the table."""
    run = _stream_run(spark, "stream_detail_upsert")
    details = stream_sources.read_table_stream(spark, tables_dir, "details")
    stream_sources.run_until_caught_up(stream_ingest.start_detail_upsert(
        details, run + "/latest", run + "/quarantine", run + "/checkpoint"))
    return stream_ingest.read_latest(spark, run + "/latest")


def stream_load_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every load run's snapshot from page and detail streams; returns the snapshots."""
    run = _stream_run(spark, "stream_load_snapshots")
    loads = tables.read_loads(spark, tables_dir)
    pages = stream_sources.read_table_stream(spark, tables_dir, "search_pages")
    details = stream_sources.read_table_stream(spark, tables_dir, "details")
    for query in stream_ingest.start_load_snapshots(spark, pages, details, run + "/work", run + "/snapshots"):
        stream_sources.run_until_caught_up(query)
    listed = stream_ingest.read_listed_ids(spark, run + "/work/listed", loads)
    return stream_ingest.read_snapshots(spark, run + "/snapshots", listed)


def stream_current_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep all three statistics current while vacancies are fetched again; returns them as stored."""
    run = _stream_run(spark, "stream_current_stats")
    details = stream_sources.read_table_stream(spark, tables_dir, "details")
    stream_sources.run_until_caught_up(stream_stats.start_current_stats(details, run + "/current", run + "/checkpoint"))
    return stream_stats.read_current_stats(spark, run + "/current")


# --- imputation -----------------------------------------------------------------------------

def impute_experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted experience level for each vacancy without one."""
    return impute.impute_experience_level(tables.read_vacancies(spark, tables_dir))


# --- per-load and per-keyword label reports ---------------------------------------------

def schedule_report_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent schedules of each load run's snapshot."""
    counts = stats.label_counts(_all_snapshots(spark, tables_dir), "schedule", ["load_id"])
    return reports.top_k(counts, reports.DEFAULT_K, ["load_id"])


def experience_report_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent experience levels of each load run's snapshot."""
    counts = stats.label_counts(_all_snapshots(spark, tables_dir), "experience", ["load_id"])
    return reports.top_k(counts, reports.DEFAULT_K, ["load_id"])


def _label_counts_by_keyword(spark: SparkSession, tables_dir: str, field: str) -> DataFrame:
    loads, pages, details = _landed(spark, tables_dir)
    latest = snapshots.latest_load(loads, ("keyword",))
    counts = stats.label_counts(snapshots.load_snapshots(latest, pages, details), field, ["load_id"])
    return (counts.join(latest.select("load_id", F.col("keyword").alias("search_keyword")), "load_id")
            .select("search_keyword", "keyword", "count"))


def schedule_counts_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies per schedule for each search keyword, over its most recent load."""
    return _label_counts_by_keyword(spark, tables_dir, "schedule")


def experience_counts_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies per experience level for each search keyword, over its most recent load."""
    return _label_counts_by_keyword(spark, tables_dir, "experience")


def stream_skill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep skill demand current from the landed vacancies, then report its top 50 from the store."""
    run = _stream_run(spark, "stream_skill_report")
    vac = stream_sources.read_table_stream(spark, tables_dir, "vacancies")
    stream_sources.run_until_caught_up(
        stream_stats.start_skill_stat(spark, vac, run + "/stats", run + "/checkpoint"))
    return pipelines.report_stored(spark, run + "/stats", store.SKILL_STAT_NAME)
