"""Explicit schemas for every table the library reads or writes.

Nothing is ever inferred: stored vacancy documents, landed responses and
statistics all go through the types declared here.  The wire schemas are the
shapes of the raw JSON bodies; numeric fields that the job site sometimes
quotes are declared as strings and converted after decoding.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID_NAME = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

ID_NAME_URL = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])

SALARY = T.StructType([
    T.StructField("from", T.LongType()),
    T.StructField("to", T.LongType()),
    T.StructField("currency", T.StringType()),
])

KEY_SKILL = T.StructType([T.StructField("name", T.StringType())])

# The stored vacancy document: every field nullable.
VACANCY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", SALARY),
    T.StructField("area", ID_NAME_URL),
    T.StructField("experience", ID_NAME),
    T.StructField("schedule", ID_NAME),
    T.StructField("employment", ID_NAME),
    T.StructField("description", T.StringType()),
    T.StructField("key_skills", T.ArrayType(KEY_SKILL)),
    T.StructField("employer", ID_NAME_URL),
    T.StructField("created_at", T.StringType()),
])

VACANCY_FIELDS = [f.name for f in VACANCY.fields]

# Column used by JSON decoding to flag bodies that are not valid JSON.
CORRUPT_COLUMN = "_corrupt_record"

# A vacancy as the detail endpoint sends it: id and salary bounds may be
# quoted strings or bare numbers, so they are read as text first.
VACANCY_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.StructType([
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("currency", T.StringType()),
    ])),
    T.StructField("area", ID_NAME_URL),
    T.StructField("experience", ID_NAME),
    T.StructField("schedule", ID_NAME),
    T.StructField("employment", ID_NAME),
    T.StructField("description", T.StringType()),
    T.StructField("key_skills", T.ArrayType(KEY_SKILL)),
    T.StructField("employer", ID_NAME_URL),
    T.StructField("created_at", T.StringType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# One search response page; only item ids and the page count drive the load.
PAGE_WIRE = T.StructType([
    T.StructField("found", T.StringType()),
    T.StructField("pages", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

LOADS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DETAILS = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "vacancies": VACANCY,
    "loads": LOADS,
    "search_pages": SEARCH_PAGES,
    "details": DETAILS,
}

# Stored statistics: label counts are whole numbers, skill demand a percentage.
LABEL_STAT = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("count", T.LongType()),
])

SKILL_STAT = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("count", T.DoubleType()),
])
