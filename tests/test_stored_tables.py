"""Tables made of several files, named runs, and statistics stored in different ways."""

import os

import pytest

from tests.conftest import data_root, rows_of
from vacancyscope import __main__ as cli
from vacancyscope import workspace
from vacancyscope.plans import jobs, pipelines
from vacancyscope.sources import store


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("vacancies", "loads", "search_pages", "details"):
        (spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet")).repartition(3)
         .write.parquet(f"{folder}/{name}.parquet"))
    return folder


@pytest.mark.parametrize("stream, batch", [
    (jobs.stream_schedule_stat, jobs.compute_schedule_stat),
    (jobs.stream_detail_upsert, jobs.latest_detail_per_id),
    (jobs.stream_listed_ids, jobs.listed_ids),
])
def test_streams_read_tables_of_several_files(spark, split_tables, stream, batch):
    found = stream(spark, split_tables)
    assert found.count() > 0
    assert rows_of(found) == rows_of(batch(spark, split_tables).select(*found.columns))


def test_statistics_stored_one_by_one_are_read_together(spark, tmp_dir):
    labels = spark.createDataFrame([("a", 2), ("b", 1)], "keyword string, count long")
    for name in (store.SCHEDULE_STAT_NAME, store.EXPERIENCE_STAT_NAME):
        store.write_stat(labels, tmp_dir, name)
        store.replace_table(spark, labels, store.stat_path(tmp_dir, name), labels.schema)
    want = [(name, k, n) for name in (store.SCHEDULE_STAT_NAME, store.EXPERIENCE_STAT_NAME) for k, n in (("a", 2.0), ("b", 1.0))]
    assert rows_of(store.read_all_stats(spark, tmp_dir)) == sorted(want, key=repr)
    assert sorted(os.listdir(tmp_dir)) == sorted(f"stat={n}" for n in (store.SCHEDULE_STAT_NAME, store.EXPERIENCE_STAT_NAME))


def test_runs_of_one_name_share_their_folder(spark):
    assert workspace.new_run_dir(spark, "job") != workspace.new_run_dir(spark, "job")
    spark.conf.set(workspace.RUN_CONF, "nightly")
    try:
        assert workspace.new_run_dir(spark, "job") == workspace.new_run_dir(spark, "job")
        folder = os.path.join(data_root(), "sf0.001")
        assert rows_of(jobs.stream_schedule_stat(spark, folder)) == rows_of(jobs.stream_schedule_stat(spark, folder))
    finally:
        spark.conf.unset(workspace.RUN_CONF)


def test_command_line_passes_job_parameters(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    assert cli.main(["compute_stat_by_name", folder, "--set", "name=scheduleWordCount", "--output", tmp_dir + "/out"]) == 0
    assert rows_of(spark.read.parquet(tmp_dir + "/out").select("keyword")) == rows_of(
        jobs.compute_schedule_stat(spark, folder).select("keyword"))
    with pytest.raises(SystemExit):
        cli.main(["compute_stat_by_name", folder, "--set", "colour=red"])
