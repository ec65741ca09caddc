import datetime

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.fixtures import small_load
from vacancyscope.functions.urls import search_url
from vacancyscope.operators import details as det
from vacancyscope.operators import listing, snapshots
from vacancyscope.schemas import LOADS

D = datetime.date


def _loads(spark, *as_of):
    t = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "k", d, t) for i, d in enumerate(as_of)], LOADS)


def test_windows_span_one_calendar_month_and_exclude_as_of(spark):
    rows = listing.day_windows(_loads(spark, D(2024, 3, 31), D(2023, 3, 1))).collect()
    leap = sorted(r["date_from"] for r in rows if r["load_id"] == 0)
    plain = sorted(r["date_from"] for r in rows if r["load_id"] == 1)
    assert (len(leap), leap[0], leap[-1]) == (31, D(2024, 2, 29), D(2024, 3, 30))
    assert (len(plain), plain[0], plain[-1]) == (28, D(2023, 2, 1), D(2023, 2, 28))
    assert all(r["date_to"] == r["date_from"] + datetime.timedelta(days=1) for r in rows)


def test_listing_follows_the_page_cutoff(spark):
    loads, pages, _ = small_load(spark)
    kept = listing.kept_pages(loads.where("load_id = 1"), pages)
    ids = sorted(r["request_id"] for r in listing.listed_ids(kept).collect())
    assert ids == [1, 2, 3, 3, 4, 5, 6]


def test_page_cutoff_rows(spark):
    loads, pages, _ = small_load(spark)
    got = rows_of(listing.page_cutoff(loads, pages))
    assert got == sorted([
        (1, D(2024, 2, 29), 0, 2), (1, D(2024, 2, 29), 1, 1), (1, D(2024, 3, 1), 0, 2),
        (1, D(2024, 3, 30), 0, 1), (1, D(2024, 3, 30), 1, 1), (2, D(2024, 3, 2), 0, 1)], key=repr)


def test_copies_of_a_page_count_once(spark):
    loads, pages, _ = small_load(spark)
    doubled = pages.unionByName(pages)
    assert rows_of(listing.page_cutoff(loads, doubled)) == rows_of(listing.page_cutoff(loads, pages))


def test_missing_first_page_keeps_nothing(spark):
    loads, pages, _ = small_load(spark)
    no_first = pages.where(~((F.col("day") == D(2024, 2, 29)) & (F.col("page") == 0)))
    days = {r["day"] for r in listing.page_cutoff(loads, no_first).collect()}
    assert D(2024, 2, 29) not in days


def test_snapshot_keeps_latest_usable_detail_of_listed_ids(spark):
    loads, pages, details = small_load(spark)
    snap = snapshots.snapshot_of(loads, pages, details, 1)
    assert rows_of(snap.select("id", "name")) == [(1, "a"), (2, "b"), (3, "new"), (6, "f")]


def test_all_runs_equal_single_runs(spark):
    loads, pages, details = small_load(spark)
    every = rows_of(snapshots.load_snapshots(loads, pages, details).select("load_id", "id"))
    assert every == [(1, 1), (1, 2), (1, 3), (1, 6)]


def test_detail_rejects_reasons(spark):
    _, _, details = small_load(spark)
    got = rows_of(det.detail_rejects(details).select("fetch_seq", "reason"))
    assert got == [(5, "null"), (6, "undecodable"), (8, "null")]


def test_truncated_body_is_not_usable(spark):
    # A body cut off mid-record: its id parses, but it is not a complete object.
    t = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, 1, 5, t, '{"id":"5","name":"x","key_skills":[{"name"')],
                               "fetch_seq bigint, load_id bigint, request_id bigint, fetched_at timestamp, body string")
    assert det.usable_details(df).count() == 0
    assert det.detail_rejects(df).collect()[0]["reason"] == "undecodable"


def test_merge_equals_latest_over_everything(spark):
    _, _, details = small_load(spark)
    full = rows_of(det.latest_detail_per_id(details))
    for cut in range(0, 10):
        base = det.latest_detail_per_id(details.where(F.col("fetch_seq") <= cut))
        merged = det.merge_latest(base, details.where(F.col("fetch_seq") > cut))
        assert rows_of(merged) == full
        again = det.merge_latest(merged, details.where(F.col("fetch_seq") > cut))
        assert rows_of(again) == full


def test_keyword_is_form_encoded(spark):
    df = spark.createDataFrame([("C# dev",)], "k string")
    url = df.select(search_url("https://h", F.col("k"), F.lit(D(2024, 1, 2)), F.lit(0))).first()[0]
    assert url == "https://h/vacancies?text=C%23+dev&date_from=2024-01-02&date_to=2024-01-03&page=0&per_page=100"


def test_search_page_rejects(spark):
    t = datetime.datetime(2024, 1, 1)
    rows = [(1, D(2024, 1, 1), 0, t, None), (1, D(2024, 1, 1), 1, t, "<html>500</html>"),
            (1, D(2024, 1, 1), 2, t, '{"items":[]}'), (1, D(2024, 1, 1), 3, t, '{"pages":1}'),
            (1, D(2024, 1, 1), 4, t, '{"items":[{"id":"1"}]')]
    df = spark.createDataFrame(rows, "load_id bigint, day date, page int, fetched_at timestamp, body string")
    got = rows_of(listing.search_page_rejects(df).select("page", "reason"))
    assert got == [(0, "null"), (1, "undecodable"), (3, "undecodable"), (4, "undecodable")]


def test_unknown_load_is_rejected_and_a_known_one_stored(spark, tmp_dir):
    import pytest

    from vacancyscope.plans import pipelines
    loads, pages, details = small_load(spark)
    with pytest.raises(ValueError):
        pipelines.load_snapshot(spark, loads, pages, details, 999, tmp_dir + "/snap", tmp_dir + "/q")
    snap = pipelines.load_snapshot(spark, loads, pages, details, 1, tmp_dir + "/snap", tmp_dir + "/q",
                                   tmp_dir + "/work")
    assert rows_of(snap.select("id", "name")) == [(1, "a"), (2, "b"), (3, "new"), (6, "f")]
    rejects = spark.read.parquet(tmp_dir + "/q")
    assert rows_of(rejects.select("fetch_seq", "reason")) == [(5, "null"), (6, "undecodable"), (8, "null")]
    first = rows_of(snap)
    # A rerun replaces the stored snapshot with the same rows.
    again = pipelines.load_snapshot(spark, loads, pages, details, 1, tmp_dir + "/snap", tmp_dir + "/q",
                                    tmp_dir + "/work2")
    assert rows_of(again) == first


def test_small_load_summaries(spark):
    from vacancyscope.plans import pipelines
    loads, pages, details = small_load(spark)
    kept = listing.kept_pages(loads, pages)
    assert rows_of(listing.repeated_listings(kept)) == [(1, 3, 2, 2)]
    assert rows_of(pipelines.listed_without_detail(loads, pages, details)) == [(1, 4), (1, 5), (2, 94)]
    summary = {(r["load_id"], r["day"]): (r["pages_kept"], r["listed"], r["distinct_listed"])
               for r in listing.load_day_summary(loads, kept).collect()}
    assert len(summary) == 62
    assert summary[(1, D(2024, 2, 29))] == (2, 3, 3)
    assert summary[(1, D(2024, 3, 1))] == (1, 2, 2)
    assert summary[(1, D(2024, 3, 30))] == (2, 2, 2)
    assert summary[(2, D(2024, 3, 2))] == (1, 1, 1)
    assert summary[(1, D(2024, 3, 15))] == (0, 0, 0)


def test_search_urls_cover_window_days_only(spark):
    loads, pages, _ = small_load(spark)
    urls = {(r["load_id"], r["day"], r["page"]): r["url"]
            for r in listing.search_request_urls(loads, pages, "https://h").collect()}
    assert (1, D(2024, 2, 28), 0) not in urls and (1, D(2024, 3, 31), 0) not in urls
    assert len(urls) == 10
    assert urls[(1, D(2024, 3, 30), 1)] == (
        "https://h/vacancies?text=java&date_from=2024-03-30&date_to=2024-03-31&page=1&per_page=100")
    assert urls[(2, D(2024, 3, 2), 0)].startswith("https://h/vacancies?text=sql&date_from=2024-03-02")
