"""Randomised checks against brute-force Python versions of the operators."""

import datetime
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import rows_of
from tests.fixtures import vacancies_df
from vacancyscope.operators import details as det
from vacancyscope.operators import listing, reports, stats
from vacancyscope.schemas import DETAILS, LOADS, SEARCH_PAGES

SETTINGS = settings(max_examples=20, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Labels that differ only by case, spacing, accents or dashes.
NAMES = ["Java", "java", "Java ", " Java", "Java  SQL", "Café", "Café", "1–3", "1-3", 'a"b', "a\\b", "Ж"]

name = st.one_of(st.none(), st.sampled_from(NAMES))
label = st.one_of(st.none(), st.fixed_dictionaries({"id": st.sampled_from(["a", "b"]), "name": name}))
skill = st.one_of(st.none(), st.fixed_dictionaries({"name": name}))
skills = st.one_of(st.none(), st.lists(skill, max_size=6))
vacancy = st.fixed_dictionaries({"schedule": label, "experience": label, "key_skills": skills})


def _docs(raw):
    return [{"id": i, **doc} for i, doc in enumerate(raw)]


@SETTINGS
@given(st.lists(vacancy, max_size=25))
def test_label_counts_equal_brute_force(spark, raw):
    docs = _docs(raw)
    expected = Counter(d["schedule"]["name"] for d in docs if d["schedule"] and d["schedule"]["name"] is not None)
    got = dict(stats.label_counts(vacancies_df(spark, docs), "schedule").collect())
    assert got == dict(expected)


@SETTINGS
@given(st.lists(vacancy, max_size=25))
def test_skill_demand_equals_brute_force(spark, raw):
    docs = _docs(raw)
    base = sum(1 for d in docs if d["key_skills"] is not None)
    mentions = Counter(s["name"] for d in docs for s in (d["key_skills"] or [])
                       if s is not None and s["name"] is not None)
    expected = {k: (n / base) * 100 for k, n in mentions.items()}
    df = vacancies_df(spark, docs)
    assert dict(stats.skill_demand(df).collect()) == expected
    assert dict(stats.skill_demand(df.repartition(3)).collect()) == expected
    combined = {(r["stat"], r["keyword"]): r["count"] for r in stats.all_stats(df).collect()}
    assert {k: v for (s, k), v in combined.items() if s == "skill"} == expected


@SETTINGS
@given(st.lists(vacancy, max_size=25), st.integers(min_value=1, max_value=5))
def test_report_is_the_prefix_of_the_sorted_statistic(spark, raw, k):
    stat = stats.skill_demand(vacancies_df(spark, _docs(raw)))
    full = sorted(((r["keyword"], r["count"]) for r in stat.collect()),
                  key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    got = [(r["rank"], r["keyword"], r["count"]) for r in reports.top_k(stat, k).collect()]
    assert got == [(i + 1, kw, c) for i, (kw, c) in enumerate(full[:k])]


D0 = datetime.date(2024, 3, 1)
T0 = datetime.datetime(2024, 3, 31)
page_body = st.one_of(
    st.none(), st.just("{oops"), st.just('{"items":[]}'),
    st.builds(lambda ids, p: json.dumps({"items": [{"id": str(i)} for i in ids], "pages": p}),
              st.lists(st.integers(1, 30), min_size=1, max_size=3), st.integers(-1, 4)))
landed_page = st.tuples(st.integers(0, 2), st.integers(0, 5), page_body)


def _usable(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) and obj.get("items") else None


def _loader(pages):
    """The loader's own loop: page 0, then 1..P while the response is usable."""
    kept = []
    for day in {d for d, _, _ in pages}:
        landed = {p: b for d, p, b in pages if d == day}
        first = _usable(landed.get(0))
        if first is None:
            continue
        kept.append((day, 0))
        last = max(first.get("pages") or 0, 0)
        for page in range(1, last + 1):
            if _usable(landed.get(page)) is None:
                break
            kept.append((day, page))
    return sorted(kept)


@SETTINGS
@given(st.lists(landed_page, max_size=12))
def test_page_cutoff_equals_the_loader_loop(spark, landed):
    # Keep one body per (day, page): copies of a landed page are identical.
    unique = {}
    for day, page, body in landed:
        unique.setdefault((day, page), body)
    pages = [(D0 + datetime.timedelta(days=d), p, b) for (d, p), b in unique.items()]
    rows = [(1, day, page, T0, body) for day, page, body in pages]
    pages_df = spark.createDataFrame(rows + rows[:2], SEARCH_PAGES)
    loads = spark.createDataFrame([(1, "k", datetime.date(2024, 3, 20), T0)], LOADS)
    got = sorted((r["day"], r["page"]) for r in listing.page_cutoff(loads, pages_df).collect())
    assert got == _loader(pages)


detail_row = st.tuples(st.integers(1, 4), st.one_of(
    st.none(), st.just("{oops"), st.builds(lambda i, n: json.dumps({"id": str(i), "name": n}),
                                           st.integers(1, 4), st.sampled_from(["a", "b", "c"]))))


@SETTINGS
@given(st.lists(detail_row, max_size=12), st.integers(0, 12))
def test_merge_is_idempotent_and_equals_latest(spark, raw, cut):
    rows = [(seq, 1, rid, T0, body) for seq, (rid, body) in enumerate(raw)]
    details = spark.createDataFrame(rows, DETAILS)
    full = rows_of(det.latest_detail_per_id(details))
    base = det.latest_detail_per_id(details.where(f"fetch_seq <= {cut}"))
    batch = details.where(f"fetch_seq > {cut}")
    once = det.merge_latest(base, batch)
    assert rows_of(once) == full
    assert rows_of(det.merge_latest(once, batch)) == full
