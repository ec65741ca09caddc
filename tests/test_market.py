"""Employer profiles, skill trends and load progress against plain Python versions."""

import os
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_root, rows_of
from tests.fixtures import vacancies_df
from vacancyscope.operators import details as det
from vacancyscope.operators import listing, market
from vacancyscope.plans import jobs
from vacancyscope.sources import tables


def skills(*names):
    return [None if name is None else {"name": name} for name in names]


# Made-up vacancies: a month without vacancies, one without skills, employers that share a name, missing parts.
VACANCIES = [
    {"id": 1, "created_at": "2023-12-31T23:00:00+0300", "key_skills": skills("SQL", "SQL", "Java"),
     "employer": {"id": "7", "name": "A"}, "area": {"id": "1"}},
    {"id": 2, "created_at": "2024-01-01T00:00:00+0300", "key_skills": skills("Java", None, "java"),
     "employer": {"id": "7", "name": None}, "area": {"id": "1"}},
    {"id": 3, "created_at": "2024-01-05", "key_skills": [], "employer": {"id": "8", "name": "A"}, "area": {"id": None}},
    {"id": 4, "created_at": "2024-03-05", "key_skills": [], "employer": {"id": None, "name": "A"}, "area": {"id": "2"}},
    {"id": 5, "created_at": "2024-02-05", "key_skills": None, "employer": {"id": "8", "name": "B"}},
    {"id": 6, "created_at": "2024-13-05", "key_skills": skills("C"), "employer": None},
    {"id": 7, "created_at": None, "key_skills": skills("C"), "employer": {"id": "9 ", "name": "Z"}, "area": {"id": "3"}},
]


@pytest.fixture(scope="module", params=["made up", "sf0.001"])
def vacancies(request, spark):
    if request.param == "made up":
        return vacancies_df(spark, VACANCIES)
    return tables.read_vacancies(spark, os.path.join(data_root(), request.param))


def _names(row):
    return [s["name"] for s in row["key_skills"] or [] if s is not None and s["name"] is not None]


def test_employer_profile(vacancies):
    groups = defaultdict(list)
    for row in vacancies.collect():
        if row["employer"] is not None and row["employer"]["id"] is not None:
            groups[row["employer"]["id"]].append(row)
    total = sum(map(len, groups.values()))
    want = {}
    for employer, rows in groups.items():
        counts = Counter(name for row in rows for name in _names(row))
        top = sorted(counts.items(), key=lambda item: (-item[1], item[0].encode()))[:50]
        areas = {row["area"]["id"] for row in rows if row["area"] is not None} - {None}
        want[employer] = (max(rows, key=lambda row: row["id"])["employer"]["name"], len(rows), len(rows) / total * 100, len(areas), top)
    got = {row[0]: (*row[1:5], [tuple(skill) for skill in row[5]]) for row in market.employer_profile(vacancies).collect()}
    assert got == want


def test_skill_trend(vacancies):
    lists, mentions = Counter(), Counter()
    for row in vacancies.collect():
        month = (row["created_at"] or "")[:7]
        if row["key_skills"] is not None and len(month) == 7 and "01" <= month[5:] <= "12":
            lists[month] += 1
            mentions.update((month, name) for name in _names(row))

    def demand(month, skill):
        return mentions[month, skill] / lists[month] * 100

    want = {}
    for month in list(lists):
        year, number = int(month[:4]), int(month[5:])
        before = f"{year - (number == 1):04}-{number - 1 or 12:02}"
        for skill in {skill for _, skill in mentions}:
            count = demand(month, skill)
            want[month, skill] = (count, count - demand(before, skill) if before in lists else None)
    assert {(m, k): (count, change) for m, k, count, change in market.skill_trend(vacancies).collect()} == want


def test_load_progress(spark):
    folder = os.path.join(data_root(), "sf0.001")
    loads, pages = tables.read_loads(spark, folder), tables.read_search_pages(spark, folder)
    kept, days = defaultdict(set), defaultdict(set)
    for row in listing.kept_pages(loads, pages).collect():
        kept[row["load_id"]].add((row["day"], row["page"], row["last_page"]))
    for row in listing.load_days(loads).collect():
        days[row["load_id"]].add(row["day"])
    listed = {tuple(row) for row in listing.distinct_listed(listing.kept_pages(loads, pages)).collect()}
    good = {row["fetch_seq"] for row in det.decode_details(tables.read_details(spark, folder)).collect()}
    fetched = {(row["load_id"], row["fetch_seq"]) for row in tables.read_details(spark, folder).collect()
               if (row["load_id"], row["request_id"]) in listed}
    landed = {(row["load_id"], row["day"], row["page"]) for row in pages.collect()}
    want = []
    for (load,) in loads.select("load_id").collect():
        whole = {day for day, page, last in kept[load] if page == last}
        ids = sum(of == load for of, _ in listed)
        usable = sum(of == load and seq in good for of, seq in fetched)
        want.append((load, len(kept[load]) + len(days[load] - whole) + ids, sum(of == load for of, *_ in landed), len(kept[load]), ids,
                     usable, sum(of == load for of, _ in fetched) - usable))
    assert rows_of(jobs.load_progress(spark, folder)) == sorted(want)
