"""Small hand-written inputs with known results; every row is made up for the tests."""

from __future__ import annotations

import datetime
import json

from vacancyscope.schemas import DETAILS, LOADS, SEARCH_PAGES, VACANCY

# Eight vacancies covering null parents, empty and null skill lists, repeated
# skills and labels that differ only by case or a trailing space.
SMALL_VACANCIES = [
    {"id": 1, "experience": {"id": "j", "name": "Junior"}, "schedule": {"id": "f", "name": "Full day"},
     "key_skills": [{"name": "Java"}, {"name": "SQL"}]},
    {"id": 2, "experience": {"id": "m", "name": "Middle"}, "schedule": {"id": "f", "name": "Full day"},
     "key_skills": [{"name": "Java"}, {"name": "Java"}, {"name": "Spring Boot"}]},
    {"id": 3, "experience": {"id": "m", "name": "Middle"}, "schedule": {"id": "r", "name": "Remote"},
     "key_skills": []},
    {"id": 4, "schedule": {"id": "r", "name": "Remote"}, "key_skills": None},
    {"id": 5, "experience": {"id": "m", "name": "Middle"}, "key_skills": [{"name": "java"}, {"name": "SQL"}]},
    {"id": 6, "experience": {"id": "j", "name": "Junior"}, "schedule": {"id": "x", "name": "Full day"},
     "key_skills": [{"name": "Java "}]},
    {"id": 7, "key_skills": [{"name": "SQL"}, {"name": "C++"}]},
    {"id": 8, "experience": {"id": "m", "name": "Middle"}, "schedule": {"id": "h", "name": "Гибкий график"}},
]


def vacancies_df(spark, docs):
    rows = [tuple(doc.get(f.name) for f in VACANCY.fields) for doc in docs]
    return spark.createDataFrame(rows, VACANCY)


def small_vacancies(spark):
    return vacancies_df(spark, SMALL_VACANCIES)


D = datetime.date
T0 = datetime.datetime(2024, 3, 31, 10, 0, 0)


def _page(ids, pages):
    return json.dumps({"items": [{"id": str(i)} for i in ids], "pages": pages})


# One load of keyword 'java' as of 2024-03-31, and one other load.
SMALL_LOADS = [(1, "java", D(2024, 3, 31), T0), (2, "sql", D(2024, 3, 31), T0)]

SMALL_PAGES = [
    (1, D(2024, 2, 28), 0, _page([90], 1)),     # before the window
    (1, D(2024, 2, 29), 0, _page([1, 2], 2)),   # first window day
    (1, D(2024, 2, 29), 1, _page([3], 2)),
    (1, D(2024, 2, 29), 2, _page([], 2)),       # the extra request, empty
    (1, D(2024, 3, 1), 0, _page([3, 4], 3)),    # id 3 repeats
    (1, D(2024, 3, 1), 1, _page([], 3)),        # stops the day
    (1, D(2024, 3, 1), 2, _page([91], 3)),      # never reached
    (1, D(2024, 3, 30), 0, _page([5], 1)),      # last window day
    (1, D(2024, 3, 30), 1, _page([6], 9)),      # page P itself is read; its own pages ignored
    (1, D(2024, 3, 30), 2, _page([92], 9)),     # beyond page 0's pages
    (1, D(2024, 3, 31), 0, _page([93], 1)),     # as_of itself is excluded
    (2, D(2024, 3, 2), 0, _page([94], 1)),      # another load
]

SMALL_DETAILS = [
    (1, 1, 1, '{"id":"1","name":"a","extra":true}'),
    (2, 1, 2, '{"id":2,"name":"b"}'),
    (3, 1, 3, '{"id":"3","name":"old"}'),
    (4, 1, 3, '{"id":"3","name":"new"}'),
    (5, 1, 4, None),
    (6, 1, 5, '{oops'),
    (7, 1, 6, '{"id":"6","name":"f"}'),
    (8, 1, 6, None),
    (9, 1, 91, '{"id":"91","name":"x"}'),
]


def small_load(spark):
    loads = spark.createDataFrame(SMALL_LOADS, LOADS)
    pages = spark.createDataFrame([(*p[:3], T0, p[3]) for p in SMALL_PAGES], SEARCH_PAGES)
    details = spark.createDataFrame([(d[0], d[1], d[2], T0, d[3]) for d in SMALL_DETAILS], DETAILS)
    return loads, pages, details
