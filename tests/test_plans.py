"""Physical plan properties that matter at scale."""

import os

import pytest

from tests.conftest import data_root
from vacancyscope.operators import details as det
from vacancyscope.operators import listing, reports, snapshots, stats
from vacancyscope.plans import jobs
from vacancyscope.sources import tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _plan(df, capsys, run=True):
    if run:
        df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_label_count_reads_one_leaf_and_pushes_the_null_filter(spark, folder, capsys):
    plan = _plan(stats.label_counts(tables.read_vacancies(spark, folder), "schedule"), capsys, run=False)
    assert "ReadSchema: struct<schedule:struct<name:string>>" in plan
    assert "IsNotNull(schedule)" in plan


def test_report_is_a_distributed_top_k(spark, folder, capsys):
    rep = reports.top_k(stats.label_counts(tables.read_vacancies(spark, folder), "experience"))
    assert "TakeOrderedAndProject" in _plan(rep, capsys, run=False)


@pytest.mark.parametrize("build", [
    lambda v: stats.skill_demand(v),
    lambda v: stats.all_stats(v),
])
def test_statistics_scan_the_vacancies_once(spark, folder, capsys, build):
    plan = _plan(build(tables.read_vacancies(spark, folder)), capsys)
    assert "isFinalPlan=true" in plan
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_each_detail_body_is_parsed_once(spark, folder, capsys):
    plan = _plan(det.latest_detail_per_id(tables.read_details(spark, folder)), capsys, run=False)
    physical = plan.split("== Physical Plan ==")[-1]
    assert physical.count("from_json(") == 1


def test_no_python_in_batch_statistics_and_snapshots(spark, folder, capsys):
    loads, pages, details = (tables.read_loads(spark, folder), tables.read_search_pages(spark, folder),
                             tables.read_details(spark, folder))
    for df in (stats.skill_demand(tables.read_vacancies(spark, folder)),
               snapshots.load_snapshots(loads, pages, details),
               listing.load_day_summary(loads, listing.kept_pages(loads, pages))):
        plan = _plan(df, capsys, run=False)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_latest_per_id_limits_before_the_shuffle(spark, folder, capsys):
    plan = _plan(det.latest_detail_per_id(tables.read_details(spark, folder)), capsys, run=False)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_load_snapshot_pushes_the_load_filter_into_both_scans(spark, folder, capsys):
    loads = tables.read_loads(spark, folder)
    load_id = loads.first()["load_id"]
    snap = snapshots.snapshot_of(loads, tables.read_search_pages(spark, folder),
                                 tables.read_details(spark, folder), load_id)
    plan = _plan(snap, capsys, run=False)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    pages = [s for s in scans if "day#" in s and "body#" in s]
    details = [s for s in scans if "fetch_seq#" in s]
    assert pages and details
    assert all(f"EqualTo(load_id,{load_id})" in s for s in pages + details)


@pytest.mark.parametrize("job", [jobs.skill_demand_per_load, jobs.skill_report_per_load, jobs.skill_demand_by_keyword])
def test_skills_per_load_read_details_once(spark, tables_dir, job, monkeypatch):
    counted = []
    tally = stats.skill_tally

    def counting(*args):
        counted.append(tally(*args))
        return counted[-1]

    monkeypatch.setattr(stats, "skill_tally", counting)
    found = job(spark, tables_dir)
    # The tally is built once from one scan; the result reads only its checkpoint.
    assert [plan_text(built).count("/details.parquet") for built in counted] == [1]
    assert "/details.parquet" not in plan_text(found)


def plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString() + "".join(f for f in df.inputFiles())
