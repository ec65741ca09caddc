"""Skills in texts, related skills, salaries and vacancy histories against plain Python versions."""

import datetime
import itertools
import json
import os
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from tests.conftest import data_root, rows_of
from tests.fixtures import vacancies_df
from vacancyscope.operators import details as det
from vacancyscope.operators import history, related, text_skills
from vacancyscope.plans import pipelines
from vacancyscope.schemas import DETAILS
from vacancyscope.sources import tables


def skills(*names):
    return [None if name is None else {"name": name} for name in names]


# Made-up vacancies: overlapping skills, punctuation, tags, odd white space, accents, null names.
VACANCIES = [
    {"id": 1, "name": "Senior  C++ / Java\tdeveloper", "key_skills": skills("C++", "java", "C"),
     "description": "<p>Java</p>Script, node.js and .NET;java8 no", "salary": {"from": 10, "to": None, "currency": "RUR"},
     "schedule": {"id": "f", "name": "Full day"}},
    {"id": 2, "name": "JavaScript", "description": "c#, Café, SQL<br>Server <unclosed java",
     "key_skills": skills("SQL Server", "SQL", None, "SQL"), "salary": {"from": 20, "to": 5, "currency": "RUR"}},
    {"id": 3, "name": None, "description": None, "key_skills": skills(" Node.JS ", ".net", "café", "C#", ""),
     "salary": {"from": 1, "to": 2, "currency": None}},
    {"id": 4, "name": "Тестировщик SQL", "description": "опыт с 1С: Бухгалтерия", "key_skills": [],
     "salary": {"from": 0, "to": 7, "currency": "RUR"}, "schedule": {"id": "x", "name": "Full day"}},
    {"id": 5, "name": "x", "description": "", "key_skills": skills("1С:  Бухгалтерия", None), "schedule": {"id": "x", "name": None}},
    {"id": 6, "name": "java java", "key_skills": None, "salary": {"from": None, "to": None, "currency": "USD"},
     "experience": {"id": "m", "name": "Middle"}},
]


@pytest.fixture(scope="module", params=["made up", "sf0.001"])
def vacancies(request, spark):
    if request.param == "made up":
        return vacancies_df(spark, VACANCIES)
    return tables.read_vacancies(spark, os.path.join(data_root(), request.param))


def _names(row):
    return [s["name"] for s in row["key_skills"] or [] if s is not None and s["name"] is not None]


def _normal(text):
    return " ".join((text or "").lower().split())


def test_skills_in_text_equal_a_naive_search(vacancies):
    rows = vacancies.collect()
    vocabulary = {_normal(name) for row in rows for name in _names(row)} - {""}

    def named(text):
        return {s for s in vocabulary if s in text and any(
            not re.match(r"[^\W_]", text[m.start() - 1:m.start()]) and not re.match(r"[^\W_]", text[m.start() + len(s):][:1])
            for m in re.finditer(f"(?={re.escape(s)})", text))}

    want = []
    for row in rows:
        title, description = named(_normal(row["name"])), named(_normal(re.sub("<[^>]*>", " ", row["description"] or "")))
        own = {_normal(name) for name in _names(row)}
        want += [(row["id"], s, s in title, s in description, s in own) for s in title | description]
    learned = text_skills.vocabulary(vacancies)
    assert rows_of(text_skills.skills_in_text(vacancies, learned)) == sorted(want, key=repr)
    # A vocabulary taken in several blocks gives the same rows.
    blocks = text_skills.skills_in_text(vacancies, learned, block_chars=sum(map(len, vocabulary)) // 3 + 1)
    assert rows_of(blocks) == sorted(want, key=repr)


def test_related_skills_equal_a_plain_count(vacancies):
    rows = vacancies.collect()
    lists = sum(row["key_skills"] is not None for row in rows)
    single, both = Counter(), Counter()
    for row in rows:
        names = set(_names(row))
        single.update(names)
        both.update(itertools.permutations(names, 2))
    want = {(a, b): (n, n / single[a] * 100, n * lists / (single[a] * single[b])) for (a, b), n in both.items()}
    got = {(r.keyword, r.related): (r.vacancies, r.share, r.lift) for r in related.related_skills(vacancies).collect()}
    assert got.keys() == want.keys()
    assert all(got[pair] == pytest.approx(want[pair]) for pair in want)


def test_salary_medians_equal_a_plain_median(vacancies):
    groups = defaultdict(list)
    for row in vacancies.collect():
        if row["salary"] and row["salary"]["currency"] is not None:
            labels = {("skill", name) for name in _names(row)}
            labels |= {(f, row[f]["name"]) for f in ("schedule", "experience") if row[f] and row[f]["name"] is not None}
            for label in labels:
                groups[*label, row["salary"]["currency"]].append(row["salary"])

    def middle(salaries, bound):
        known = [s[bound] for s in salaries if s[bound] is not None]
        return float(median(known)) if known else None

    want = [(*key, len(found), middle(found, "from"), middle(found, "to")) for key, found in groups.items()]
    assert rows_of(related.salary_stat(vacancies)) == sorted(want, key=repr)


def test_no_vacancies_give_no_rows(spark):
    none = vacancies_df(spark, [])
    assert text_skills.skills_in_text(none, text_skills.vocabulary(none)).count() == 0
    assert related.related_skills(none).count() == 0
    assert related.salary_stat(none).count() == 0


def _fetches(spark, *fetched):
    day = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(seq, 1, 1, day + datetime.timedelta(days=seq), body) for seq, body in fetched], DETAILS)


def test_history_of_made_up_fetches(spark):
    record = {"id": "7", "name": "a", "salary": {"from": "1"}, "key_skills": []}
    fetched = [(1, json.dumps(record)), (2, '{"salary": {"from": 1}, "key_skills": [], "name": "\\u0061", "id": 7, "new": 1}'),
               (3, "{oops"), (4, None), (5, '{"id": 7, "name": "a", "salary": {"from": 1}}'), (6, json.dumps(record)),
               (6, json.dumps(record)), (8, '{"id": 9}')]
    seen = history.observed(_fetches(spark, *fetched))
    found = sorted((r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.key_skills)
                   for r in history.history(seen, seen).collect())
    assert found == [(7, 1, 2, 6, []), (7, 2, 6, 7, None), (7, 3, 7, None, []), (9, 1, 9, None, None)]


@pytest.mark.parametrize("split", ["fetch_seq % 2 = 0", "fetch_seq > 100", "true"])
def test_history_is_the_same_for_every_split(spark, tmp_dir, split):
    details = tables.read_details(spark, os.path.join(data_root(), "sf0.001"))
    seen = history.observed(details)
    whole = rows_of(history.history(seen, seen))
    pipelines.extend_history(spark, details.where(split), tmp_dir, "1")
    pipelines.extend_history(spark, details.where(f"not ({split})"), tmp_dir, "2")
    # The same batch once more, as after a stop, and an overlapping one.
    assert rows_of(pipelines.extend_history(spark, details.where(f"not ({split})"), tmp_dir, "2")) == whole
    assert rows_of(pipelines.extend_history(spark, details, tmp_dir, "3")) == whole
    last = sorted(((row[0], *row[4:]) for row in whole if row[3] is None), key=repr)
    assert last == rows_of(det.latest_detail_per_id(details).drop("fetch_seq"))
