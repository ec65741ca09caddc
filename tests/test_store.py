import os

import pytest

from tests.conftest import rows_of
from tests.fixtures import D, T0, small_load, small_vacancies, vacancies_df
from vacancyscope.operators import stats
from vacancyscope.plans import pipelines
from vacancyscope.sources import store, upserts


def test_storing_twice_leaves_no_duplicates(spark, tmp_dir):
    df = small_vacancies(spark)
    first = rows_of(pipelines.compute_stat(spark, df, store.SCHEDULE_STAT_NAME, tmp_dir))
    second = rows_of(pipelines.compute_stat(spark, df, store.SCHEDULE_STAT_NAME, tmp_dir))
    assert first == second


def test_empty_input_clears_the_stored_statistic(spark, tmp_dir):
    pipelines.compute_stat(spark, small_vacancies(spark), store.SKILL_STAT_NAME, tmp_dir)
    empty = pipelines.compute_stat(spark, vacancies_df(spark, []), store.SKILL_STAT_NAME, tmp_dir)
    assert empty.collect() == []


def test_counts_stored_as_text_are_read_back_as_numbers(spark, tmp_dir):
    demand = stats.skill_demand(small_vacancies(spark))
    store.write_table(demand.selectExpr("keyword", "cast(count as string) as count"),
                      store.stat_path(tmp_dir, store.SKILL_STAT_NAME))
    back = store.read_stat(spark, tmp_dir, store.SKILL_STAT_NAME)
    assert rows_of(back) == rows_of(demand)


def test_vacancy_round_trip_keeps_every_field(spark, tmp_dir):
    df = small_vacancies(spark)
    path = tmp_dir + "/vacancies"
    store.write_vacancies(df, path)
    store.write_vacancies(df, path)
    back = store.read_vacancies(spark, path)
    assert rows_of(back) == rows_of(df)
    by_id = {r["id"]: r["key_skills"] for r in back.collect()}
    assert by_id[3] == [] and by_id[4] is None


def test_replace_table_survives_reading_its_own_path(spark, tmp_dir):
    path = tmp_dir + "/t"
    store.write_table(spark.range(3), path)
    current = spark.read.parquet(path)
    replaced = store.replace_table(spark, current.selectExpr("id + 10 as id"), path, current.schema)
    assert sorted(r[0] for r in replaced.collect()) == [10, 11, 12]


def test_vacancy_documents_read_from_json_lines(spark, tmp_dir):
    # Two made-up documents: quoted numbers, an unknown field, null versus empty skills.
    lines = ['{"id":"7","name":"a","salary":{"from":"100","to":200,"currency":"RUR"},"premium":true,'
             '"key_skills":[]}',
             '{"id":8,"schedule":{"id":"r","name":"Remote"},"key_skills":null}']
    path = tmp_dir + "/docs.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    rows = {r["id"]: r for r in store.read_vacancies(spark, path, "json").collect()}
    assert rows[7]["salary"]["from"] == 100 and rows[7]["salary"]["to"] == 200
    assert rows[7]["key_skills"] == [] and rows[8]["key_skills"] is None
    assert rows[8]["schedule"]["name"] == "Remote"


def test_all_statistics_stored_in_one_write_keep_empty_ones(spark, tmp_dir):
    from vacancyscope.plans import pipelines
    # No vacancy has a skill list, so the skill statistic is empty but still stored.
    docs = [{"id": 1, "schedule": {"id": "a", "name": "Remote"}, "key_skills": None}]
    pipelines.store_all_stats(spark, small_vacancies(spark), tmp_dir)
    back = pipelines.store_all_stats(spark, vacancies_df(spark, docs), tmp_dir)
    assert rows_of(back) == [("schedule", "Remote", 1.0)]
    assert store.read_stat(spark, tmp_dir, store.SKILL_STAT_NAME).collect() == []
    assert rows_of(store.read_stat(spark, tmp_dir, store.SCHEDULE_STAT_NAME)) == [("Remote", 1)]


@pytest.mark.parametrize("step", ["write_table", "_publish"])
def test_a_stop_while_replacing_leaves_the_old_table(spark, tmp_dir, monkeypatch, step):
    path = tmp_dir + "/t"
    for n in (3, 4):
        store.replace_table(spark, spark.range(n), path, spark.range(1).schema)
    before = store.read_table(spark, path, spark.range(1).schema)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, step, stopped)
        with pytest.raises(RuntimeError):
            store.replace_table(spark, spark.range(9), path, before.schema)
    assert before.count() == store.read_table(spark, path, before.schema).count() == 4
    assert store.replace_table(spark, spark.range(9), path, before.schema).count() == 9
    # Two versions at most, whatever the number of replacements.
    assert sorted(name for name in os.listdir(path) if not name.startswith(".")) == ["_a", "_b", "_current"]


def test_changes_are_appended_and_merged(spark, tmp_dir):
    schema = "fetch_seq long, id long, name string"
    batches = [[(1, 1, "a"), (2, 2, "b")], [(3, 1, "c")], [(2, 1, "late")], [(9, 3, "d"), (4, 2, "e")]]
    tables = [spark.createDataFrame(rows, schema) for rows in batches]
    for number, rows in enumerate(tables):
        for _ in range(2):   # a batch is written again after a stop
            upserts.append_changes(rows, tmp_dir, number, rows.schema, ("id",), compact_every=3)
    want = [(3, 1, "c"), (4, 2, "e"), (9, 3, "d")]
    assert rows_of(upserts.read_latest(spark, tmp_dir, tables[0].schema, ("id",))) == want
    assert store.current_version(spark, tmp_dir + "/base")[1] == "2"


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_keyword_set_holds_each_vacancy_once(spark, tmp_dir, fmt):
    loads, pages, details = small_load(spark)
    # Made up: the other keyword finds vacancy 1 too, in a later fetch.
    pages = pages.union(spark.createDataFrame([(2, D(2024, 3, 3), 0, T0, '{"items":[{"id":"1"}],"pages":1}')], pages.schema))
    details = details.union(spark.createDataFrame([(50, 2, 1, T0, '{"id":"1","name":"newer"}')], details.schema))
    for _ in range(2):
        found = pipelines.load_keyword_set(spark, loads, pages, details, tmp_dir + "/set", tmp_dir + "/q", tmp_dir + "/w", fmt)
    assert sorted((r.id, r.name, r.keywords) for r in found.collect()) == [
        (1, "newer", ["java", "sql"]), (2, "b", ["java"]), (3, "new", ["java"]), (6, "f", ["java"])]
