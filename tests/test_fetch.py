"""The crawler and detail fetcher against an in-memory job site.

The pages and vacancy records below are made up for the test.
"""

import datetime
import json

import pytest

from tests.conftest import rows_of
from vacancyscope.plans import pipelines
from vacancyscope.schemas import LOADS
from vacancyscope.sources import fetch

BASE = "https://jobs.test"
D = datetime.date


def _search(day, page):
    nxt = day + datetime.timedelta(days=1)
    return (f"{BASE}/vacancies?text=java&date_from={day:%Y-%m-%d}&date_to={nxt:%Y-%m-%d}"
            f"&page={page}&per_page=100")


def _page(ids, pages):
    return json.dumps({"items": [{"id": str(i)} for i in ids], "pages": pages})


SITE = {
    _search(D(2024, 2, 29), 0): _page([1, 2], 2),
    _search(D(2024, 2, 29), 1): _page([3], 2),
    _search(D(2024, 2, 29), 2): _page([], 2),
    _search(D(2024, 3, 1), 0): _page([3, 4], 3),
    _search(D(2024, 3, 1), 1): "<html>503</html>",
    _search(D(2024, 3, 1), 2): _page([91], 3),
    _search(D(2024, 3, 30), 0): _page([5], 1),
    _search(D(2024, 3, 30), 1): _page([6], 9),
    _search(D(2024, 3, 30), 2): _page([92], 9),
    f"{BASE}/vacancies/1": '{"id":"1","name":"a"}',
    f"{BASE}/vacancies/2": '{"id":2,"name":"b"}',
    f"{BASE}/vacancies/3": '{"id":"3","name":"c"}',
    f"{BASE}/vacancies/5": "{oops",
    f"{BASE}/vacancies/6": '{"id":"6","name":"f"}',
}


def fake_fetch(url):
    return SITE.get(url)


@pytest.fixture
def loads(spark):
    return spark.createDataFrame([(1, "java", D(2024, 3, 31), datetime.datetime(2024, 3, 31, 9))], LOADS)


def test_crawl_stops_per_day_like_the_loader(spark, loads, tmp_dir):
    out = fetch.crawl_search_pages(spark, loads, fetch.http_service(fake_fetch, 3), tmp_dir, BASE)
    rows = rows_of(out.select("day", "page", "usable"))
    made = [r for r in rows if r[0] in (D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 30))]
    assert made == [(D(2024, 2, 29), 0, True), (D(2024, 2, 29), 1, True), (D(2024, 2, 29), 2, False),
                    (D(2024, 3, 1), 0, True), (D(2024, 3, 1), 1, False),
                    (D(2024, 3, 30), 0, True), (D(2024, 3, 30), 1, True)]
    # Every other window day: one request for page 0, answered with nothing.
    others = [r for r in rows if r not in made]
    assert len(others) == 28 and all(r[1] == 0 and not r[2] for r in others)


def test_crawl_lands_each_response_once(spark, loads, tmp_dir):
    fetch.crawl_search_pages(spark, loads, fetch.http_service(fake_fetch, 2), tmp_dir, BASE).collect()
    landed = spark.read.parquet(tmp_dir)
    assert landed.count() == landed.select("load_id", "day", "page").distinct().count() == 35


def test_concurrency_bounds_partitions(spark):
    requests = spark.range(50).selectExpr("cast(id as string) as url")
    served = fetch.http_service(lambda u: u, concurrency=3)(requests)
    assert served.rdd.getNumPartitions() == 3
    assert sorted(r["body"] for r in served.collect()) == sorted(str(i) for i in range(50))


def test_fetch_error_fails_the_load(spark, loads, tmp_dir):
    def broken(url):
        raise OSError("site down")
    with pytest.raises(Exception):
        fetch.crawl_search_pages(spark, loads, fetch.http_service(broken, 2), tmp_dir, BASE)


def test_whole_load_builds_the_snapshot(spark, loads, tmp_dir):
    service = fetch.http_service(fake_fetch, 2)
    snap = pipelines.fetch_keyword_month(spark, loads, service, service, tmp_dir + "/work",
                                         tmp_dir + "/snapshot", BASE)
    assert rows_of(snap.select("id", "name")) == [(1, "a"), (2, "b"), (3, "c"), (6, "f")]
    rejects = spark.read.parquet(tmp_dir + "/work/quarantine")
    assert rows_of(rejects.select("request_id", "reason")) == [(4, "null"), (5, "undecodable")]
