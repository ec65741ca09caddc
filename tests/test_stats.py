import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from tests.conftest import rows_of
from tests.fixtures import small_vacancies, vacancies_df
from vacancyscope.operators import reports, stats
from vacancyscope.plans import pipelines


def test_schedule_counts_merge_ids_and_skip_missing(spark):
    got = rows_of(stats.label_counts(small_vacancies(spark), "schedule"))
    assert got == sorted([("Full day", 3), ("Remote", 2), ("Гибкий график", 1)], key=repr)


def test_experience_counts(spark):
    got = rows_of(stats.label_counts(small_vacancies(spark), "experience"))
    assert got == sorted([("Middle", 4), ("Junior", 2)], key=repr)


def test_skill_demand_counts_empty_lists_and_repeats(spark):
    got = dict(stats.skill_demand(small_vacancies(spark)).collect())
    assert got == {"Java": 50.0, "SQL": 50.0, "C++": 16.666666666666664, "Java ": 16.666666666666664,
                   "Spring Boot": 16.666666666666664, "java": 16.666666666666664}


def test_skill_report_breaks_ties_by_keyword(spark):
    rep = reports.top_k(stats.skill_demand(small_vacancies(spark)))
    got = [(r["rank"], r["keyword"]) for r in rep.collect()]
    assert got == [(1, "Java"), (2, "SQL"), (3, "C++"), (4, "Java "), (5, "Spring Boot"), (6, "java")]


def test_division_happens_before_multiplication(spark):
    docs = [{"id": 1, "key_skills": [{"name": "a"}]}, {"id": 2, "key_skills": []}, {"id": 3, "key_skills": []}]
    got = dict(stats.skill_demand(vacancies_df(spark, docs)).collect())
    assert got == {"a": 33.33333333333333}


def test_skill_listed_twice_counts_twice(spark):
    docs = [{"id": 1, "key_skills": [{"name": "Java"}, {"name": "Java"}]}]
    assert dict(stats.skill_demand(vacancies_df(spark, docs)).collect()) == {"Java": 200.0}


@pytest.mark.parametrize("lists", [[None, None], [[], []]])
def test_no_skill_rows_without_named_skills(spark, lists):
    docs = [{"id": i, "key_skills": lst} for i, lst in enumerate(lists)]
    assert stats.skill_demand(vacancies_df(spark, docs)).collect() == []


def test_null_elements_and_names_do_not_change_the_base(spark):
    docs = [{"id": 1, "key_skills": [None, {"name": None}, {"name": "x"}]}, {"id": 2, "key_skills": []}]
    assert dict(stats.skill_demand(vacancies_df(spark, docs)).collect()) == {"x": 50.0}


def test_report_keeps_fifty_of_sixty(spark):
    docs = [{"id": 1, "key_skills": [{"name": f"s{i:02d}"} for i in range(60)]}]
    demand = stats.skill_demand(vacancies_df(spark, docs))
    assert demand.count() == 60
    assert [r["keyword"] for r in reports.top_k(demand).collect()] == [f"s{i:02d}" for i in range(50)]


def test_labels_pass_through_unchanged(spark):
    docs = [{"id": 1, "schedule": {"id": "a", "name": 'say "hi"'}},
            {"id": 2, "schedule": {"id": "b", "name": "a\\b"}}]
    got = {r["keyword"] for r in stats.label_counts(vacancies_df(spark, docs), "schedule").collect()}
    assert got == {'say "hi"', "a\\b"}


def test_strict_mode_fails_on_a_present_label_without_name(spark):
    docs = [{"id": 1, "schedule": {"id": "a", "name": None}}, {"id": 2, "schedule": {"id": "b", "name": "x"}}]
    df = vacancies_df(spark, docs)
    assert rows_of(stats.label_counts(df, "schedule")) == [("x", 1)]
    with pytest.raises(Exception):
        stats.label_counts(df, "schedule", strict=True).collect()


def test_strict_skill_demand_fails_on_a_null_element(spark):
    df = vacancies_df(spark, [{"id": 1, "key_skills": [None, {"name": "x"}]}])
    with pytest.raises(Exception):
        stats.skill_demand(df, strict=True).collect()


def test_strict_violations_list_positions(spark):
    docs = [{"id": 1, "schedule": {"id": "a", "name": None}, "key_skills": [None, {"name": "x"}, {"name": None}]},
            {"id": 2, "experience": {"id": "e", "name": None}, "key_skills": None}]
    got = rows_of(stats.strict_label_violations(vacancies_df(spark, docs)))
    assert got == sorted([(1, "schedule", None), (1, "key_skills", 0), (1, "key_skills", 2),
                          (2, "experience", None)], key=repr)


def test_all_stats_equal_the_separate_statistics(spark):
    df = small_vacancies(spark)
    combined = rows_of(stats.all_stats(df))
    separate = ([("skill", k, c) for k, c in stats.skill_demand(df).collect()]
                + [("schedule", k, float(c)) for k, c in stats.label_counts(df, "schedule").collect()]
                + [("experience", k, float(c)) for k, c in stats.label_counts(df, "experience").collect()])
    assert combined == rows_of(spark.createDataFrame(separate, "stat string, keyword string, count double"))


def test_unknown_statistic_name_is_rejected_before_any_job(spark, tmp_dir):
    empty = vacancies_df(spark, [])
    with pytest.raises(ValueError):
        pipelines.compute_stat(spark, empty, "salaryWordCount", tmp_dir)


def test_skill_mentions_positions_count_skipped_elements(spark):
    df = vacancies_df(spark, [{"id": 7, "key_skills": [None, {"name": "a"}, {"name": "a"}]}])
    assert rows_of(stats.skill_mentions(df)) == [(7, 1, "a"), (7, 2, "a")]


def test_skill_denominator_of_empty_table_is_zero(spark):
    assert stats.skill_denominator(vacancies_df(spark, [])).collect()[0][0] == 0


def test_strict_all_stats_fail_on_unnamed_labels_and_pass_clean_input(spark):
    bad = vacancies_df(spark, [{"id": 1, "experience": {"id": "e", "name": None}}])
    with pytest.raises(Exception):
        stats.all_stats(bad, strict=True).collect()
    clean = small_vacancies(spark)
    assert rows_of(stats.all_stats(clean, strict=True)) == rows_of(stats.all_stats(clean))
