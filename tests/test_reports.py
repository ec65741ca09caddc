import json

from tests.fixtures import small_vacancies, vacancies_df
from vacancyscope.operators import reports, stats


def test_json_rows_parse_back_exactly(spark):
    docs = [{"id": i, "schedule": {"id": "s", "name": name}, "key_skills": [{"name": name}]}
            for i, name in enumerate(['say "hi"', "a\\b", "tab\there", "line\nbreak", "Гибкий"])]
    df = vacancies_df(spark, docs)
    for stat, kind in ((stats.label_counts(df, "schedule"), int), (stats.skill_demand(df), float)):
        rep = reports.top_k(stat)
        expected = {r["rank"]: (r["keyword"], r["count"]) for r in rep.collect()}
        for row in reports.as_json(rep).collect():
            obj = json.loads(row["json"])
            assert set(obj) == {"keyword", "count"}
            assert (obj["keyword"], obj["count"]) == expected[row["rank"]]
            assert type(obj["count"]) is kind


def test_shares_sum_to_one_hundred(spark):
    rep = reports.with_share(reports.top_k(stats.label_counts(small_vacancies(spark), "schedule")))
    shares = [r["share"] for r in rep.collect()]
    assert abs(sum(shares) - 100.0) < 1e-9
    assert [round(s, 6) for s in shares] == [50.0, 33.333333, 16.666667]


def test_per_group_top_k_ranks_within_each_group(spark):
    rows = [(g, f"k{i}", i) for g in (1, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, keyword string, count bigint")
    out = reports.top_k(df, 2, ["g"]).collect()
    assert sorted((r["g"], r["rank"], r["keyword"]) for r in out) == [
        (1, 1, "k4"), (1, 2, "k3"), (2, 1, "k4"), (2, 2, "k3")]
