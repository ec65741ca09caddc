import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.fixtures import vacancies_df
from vacancyscope.operators import impute
from vacancyscope.sources import tables


def test_holdout_accuracy_beats_majority_by_five_points(spark):
    vac = tables.read_vacancies(spark, os.path.join(data_root(), "sf0.01"))
    accuracy, majority = impute.holdout_accuracy(vac)
    assert accuracy >= majority + 0.05


def test_every_unlabelled_vacancy_gets_a_seen_label(spark):
    vac = tables.read_vacancies(spark, os.path.join(data_root(), "sf0.01"))
    out = impute.impute_experience_level(vac)
    missing = vac.where(F.col("experience").isNull() | F.col("experience.name").isNull())
    assert sorted(r[0] for r in out.select("id").collect()) == sorted(r[0] for r in missing.select("id").collect())
    seen = {r[0] for r in vac.select("experience.name").distinct().collect() if r[0] is not None}
    assert {r[0] for r in out.select("predicted").distinct().collect()} <= seen


def test_title_words_drive_the_prediction(spark):
    docs = ([{"id": i, "name": f"Junior dev {i}", "experience": {"id": "n", "name": "No experience"}}
             for i in range(20)]
            + [{"id": 100 + i, "name": f"Senior dev {i}", "experience": {"id": "s", "name": "3–6 years"}}
               for i in range(20)]
            + [{"id": 500, "name": "Senior engineer"}, {"id": 501, "name": "Junior engineer"},
               {"id": 502, "name": None, "experience": {"id": "x", "name": None}}])
    out = dict(impute.impute_experience_level(vacancies_df(spark, docs)).collect())
    assert out[500] == "3–6 years" and out[501] == "No experience" and 502 in out
