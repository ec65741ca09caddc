import os

from tests.conftest import data_root
from vacancyscope import __main__ as cli


def test_every_job_is_offered():
    names = cli.job_names()
    assert "skill_stat_report" in names and "stream_load_snapshots" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_and_writes_its_result(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    out = tmp_dir + "/report"
    assert cli.main(["schedule_stat_report", folder, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)
