"""Streams fed in several files and micro-batches, stopped and resumed."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of
from vacancyscope.operators import snapshots
from vacancyscope.sources import store, tables

PARTS = 4


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """The sf0.01 tables split into shuffled part files, with re-landed copies."""
    folder = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path_factory.mktemp("landing"))
    for name in ("vacancies", "search_pages", "details"):
        df = tables.read_table(spark, folder, name)
        copies = df.sample(fraction=0.1, seed=7) if name != "vacancies" else df.limit(0)
        mixed = df.unionByName(copies).withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
        for part in range(PARTS):
            (mixed.where(F.col("_part") == part).drop("_part").coalesce(1)
             .write.mode("overwrite").parquet(f"{out}/staged/{name}-{part}"))
    return folder, out


def _land(spark, out, name, parts, target):
    """Copy staged part files of ``name`` into the watched folder."""
    os.makedirs(target, exist_ok=True)
    for part in parts:
        staged = f"{out}/staged/{name}-{part}"
        for f in sorted(os.listdir(staged)):
            if f.endswith(".parquet"):
                dest = os.path.join(target, f"{name}-{part}-{f}")
                with open(os.path.join(staged, f), "rb") as src, open(dest, "wb") as dst:
                    dst.write(src.read())


def _pattern(name):
    return f"{name}-*.parquet"


def test_pages_of_a_load_that_is_registered_later_are_kept(spark, source, tmp_dir, monkeypatch):
    from vacancyscope.plans import jobs

    folder, _ = source
    run, tables_dir = tmp_dir + "/run", tmp_dir + "/tables"
    monkeypatch.setattr(jobs, "_stream_run", lambda spark, name: f"{run}/{name}")
    loads = tables.read_loads(spark, folder)
    for name in ("search_pages", "details"):
        tables.read_table(spark, folder, name).write.parquet(f"{tables_dir}/{name}.parquet")
    loads.limit(0).write.parquet(f"{tables_dir}/loads.parquet")
    assert jobs.stream_load_snapshots(spark, tables_dir).count() == 0
    loads.write.mode("overwrite").parquet(f"{tables_dir}/loads.parquet")
    expected = snapshots.load_snapshots(loads, tables.read_search_pages(spark, folder), tables.read_details(spark, folder))
    assert rows_of(jobs.stream_load_snapshots(spark, tables_dir)) == rows_of(expected)
