import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.fixtures import small_vacancies, vacancies_df
from vacancyscope.operators import listing, reports, sketches, stats
from vacancyscope.sources import tables


@pytest.fixture(scope="module")
def vacancies(spark):
    return tables.read_vacancies(spark, os.path.join(data_root(), "sf0.01"))


def test_sketch_never_undercounts_and_stays_within_bound(vacancies):
    exact = dict(stats.skill_demand(vacancies).collect())
    est = dict(sketches.approx_skill_demand(vacancies).collect())
    assert set(est) == set(exact)
    total = sum(exact.values())
    assert all(est[k] >= exact[k] - 1e-9 for k in exact)
    assert max(est[k] - exact[k] for k in exact) <= 0.001 * total


def test_narrow_sketch_overcounts_but_keeps_support(spark):
    docs = [{"id": i, "key_skills": [{"name": f"s{i % 40}"}, {"name": "hot"}]} for i in range(200)]
    df = vacancies_df(spark, docs)
    exact = dict(stats.skill_demand(df).collect())
    est = dict(sketches.approx_skill_demand(df, depth=2, width=8).collect())
    assert set(est) == set(exact)
    assert all(est[k] >= exact[k] for k in exact)


def test_approximate_report_equals_exact_report(vacancies):
    exact = [tuple(r) for r in reports.top_k(stats.skill_demand(vacancies)).collect()]
    approx = [tuple(r) for r in sketches.approx_skill_report(vacancies).collect()]
    assert approx == exact


def test_approximate_report_with_a_narrow_sketch_is_still_exact(spark):
    docs = [{"id": i, "key_skills": [{"name": f"s{j}"} for j in range(i % 70)]} for i in range(140)]
    df = vacancies_df(spark, docs)
    exact = [tuple(r) for r in reports.top_k(stats.skill_demand(df), 10).collect()]
    approx = [tuple(r) for r in sketches.approx_skill_report(df, 10, depth=3, width=16).collect()]
    assert approx == exact


def test_a_top_skill_is_kept_when_rare_ones_share_a_cell(spark):
    cell = sketches.sketch_cells(F.col("name"), 1, 1000)[0]
    names = spark.range(200_000).select(F.concat(F.lit("s"), "id").alias("name"))
    rare = [r.name for r in names.where(cell == 7).limit(100).collect()]
    top = names.where(cell == 8).first().name
    docs = [{"id": i, "key_skills": [{"name": name}]} for i, name in enumerate(rare + [top] * 50)]
    found = sketches.approx_skill_report(vacancies_df(spark, docs), 1, depth=1, width=1000).collect()
    assert [r.keyword for r in found] == [top]


def test_distinct_skills_within_five_percent(vacancies):
    true = stats.skill_mention_counts(vacancies).count()
    est = sketches.approx_distinct_skills(vacancies).first()[0]
    assert abs(est - true) <= 0.05 * true


def test_distinct_listed_per_day_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    loads, pages = tables.read_loads(spark, folder), tables.read_search_pages(spark, folder)
    kept = listing.kept_pages(loads, pages)
    true = {(r[0], r[1]): r[2] for r in listing.load_day_summary(loads, kept).collect() if r[2] > 0}
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_listed_per_day(kept).collect()}
    assert set(est) == set(true)
    summary = {(r[0], r[1]): r[4] for r in listing.load_day_summary(loads, kept).collect()}
    assert all(abs(est[k] - summary[k]) <= 0.05 * summary[k] for k in est)


def test_small_table_support(spark):
    est = dict(sketches.approx_skill_demand(small_vacancies(spark)).collect())
    assert set(est) == {"Java", "SQL", "C++", "Java ", "Spring Boot", "java"}
