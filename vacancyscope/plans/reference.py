"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``sql/<name>.sql`` file states what a job returns in plain SQL over the
input tables registered as views under their names (``vacancies``,
``loads``, ``search_pages``, ``details``).  The test suite runs the job and
the reference query on the same folder and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("vacancyscope.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


# Job name -> reference SQL file that states its result.
JOB_REFERENCES = {
    "compute_skill_stat": "skill_demand",
    "compute_schedule_stat": "schedule_counts",
    "compute_experience_stat": "experience_counts",
    "compute_stat_by_name": "skill_demand",
    "all_stats_one_scan": "all_stats",
    "stat_store_roundtrip": "all_stats",
    "skill_mentions": "skill_mentions",
    "skill_mention_counts": "skill_mention_counts",
    "skill_denominator": "skill_denominator",
    "schedule_labels": "schedule_labels",
    "strict_label_violations": "strict_label_violations",
    "skill_stat_report": "skill_stat_report",
    "schedule_stat_report": "schedule_stat_report",
    "experience_stat_report": "experience_stat_report",
    "schedule_report_share": "schedule_report_share",
    "experience_report_share": "experience_report_share",
    "day_windows": "day_windows",
    "page_cutoff": "page_cutoff",
    "listed_ids": "listed_ids",
    "load_day_summary": "load_day_summary",
    "repeated_listings": "repeated_listings",
    "detail_request_urls": "detail_request_urls",
    "listed_details": "listed_details",
    "listed_without_detail": "listed_without_detail",
    "load_rejects": "load_rejects",
    "detail_id_mismatches": "detail_id_mismatches",
    "search_page_rejects": "search_page_rejects",
    "skill_demand_per_load": "skill_demand_per_load",
    "schedule_counts_per_load": "schedule_counts_per_load",
    "experience_counts_per_load": "experience_counts_per_load",
    "skill_report_per_load": "skill_report_per_load",
    "skill_demand_by_keyword": "skill_demand_by_keyword",
    "keyword_month_skill_report": "keyword_month_skill_report",
    "keyword_month_schedule_report": "keyword_month_schedule_report",
    "keyword_month_experience_report": "keyword_month_experience_report",
    "schedule_report_per_load": "schedule_report_per_load",
    "experience_report_per_load": "experience_report_per_load",
    "schedule_counts_by_keyword": "schedule_counts_by_keyword",
    "experience_counts_by_keyword": "experience_counts_by_keyword",
    "vacancy_store_roundtrip": "vacancy_store_roundtrip",
    "decode_search_pages": "decode_search_pages",
    "search_request_urls": "search_request_urls",
    "decode_details": "decode_details",
    "latest_detail_per_id": "latest_detail_per_id",
    "merge_new_details": "latest_detail_per_id",
    "load_all_runs": "load_all_runs",
    "current_snapshot": "current_snapshot",
    "load_keyword_month": "current_snapshot",
    "stream_detail_rejects": "detail_rejects",
    "stream_detail_upsert": "latest_detail_per_id",
    "stream_load_snapshots": "load_all_runs",
    "stream_skill_stat": "skill_demand",
    "stream_schedule_stat": "schedule_counts",
    "stream_experience_stat": "experience_counts",
    "stream_search_page_rejects": "search_page_rejects",
    "stream_listed_ids": "listed_ids",
    "stream_skill_report": "skill_stat_report",
}
