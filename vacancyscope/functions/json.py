"""Decode landed JSON bodies into typed columns with fixed schemas.

All decoding is a single ``from_json`` per body with an explicit wire
schema, so it runs inside whole-stage code generation.  Numbers that the job
site may quote (vacancy ids, salary bounds, item ids, page counts) are read
as text and converted with ``try_cast``: ``12`` and ``"12"`` both give 12,
anything that is not an integer gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.schemas import CORRUPT_COLUMN, PAGE_WIRE, VACANCY_WIRE

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def to_long(text: Column) -> Column:
    """An integer written as text (quoted or bare in the JSON), else null."""
    return text.try_cast("bigint")


def to_int(text: Column) -> Column:
    return text.try_cast("int")


def is_json_object(body: Column) -> Column:
    """True when ``body`` is a valid JSON object, false otherwise (null body too)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def parsed_object(body: Column, wire: Column) -> Column:
    """True when ``body`` parsed (as ``wire``) is a complete JSON object.

    ``from_json`` keeps the fields it read before a syntax error, so a
    truncated body can still show an id.  A body that parsed cleanly is an
    object; only bodies flagged as corrupt (rare) are checked again, which
    also tells a type mismatch inside a valid object from broken JSON.
    """
    return (F.when(wire.isNull(), F.lit(False))
            .when(wire[CORRUPT_COLUMN].isNull(), F.lit(True))
            .otherwise(is_json_object(body)))


def with_parsed(df: DataFrame, parsed: Column, name: str = "_w") -> DataFrame:
    """Add ``parsed`` (a ``from_json`` result) to ``df`` as column ``name``, evaluated once.

    Filters on decoded fields would otherwise be pushed below the projection
    with the parse copied into them, so each body would be parsed several
    times (``from_json`` runs outside generated code).  Producing the struct
    from a one-element ``explode`` makes it a materialised column that
    filters cannot be pushed beneath; the row count is unchanged because the
    single element is kept even when it is null.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def parse_vacancy_wire(body: Column) -> Column:
    """The raw wire struct of a detail body (fields still text where quoted)."""
    return F.from_json(body, VACANCY_WIRE, _PARSE_OPTIONS)


def vacancy_from_wire(wire: Column) -> list[Column]:
    """Typed vacancy columns, in stored order, from a parsed wire struct."""
    salary = wire["salary"]
    return [
        to_long(wire["id"]).alias("id"),
        wire["name"].alias("name"),
        F.when(
            salary.isNotNull(),
            F.struct(
                to_long(salary["from"]).alias("from"),
                to_long(salary["to"]).alias("to"),
                salary["currency"].alias("currency"),
            ),
        ).alias("salary"),
        wire["area"].alias("area"),
        wire["experience"].alias("experience"),
        wire["schedule"].alias("schedule"),
        wire["employment"].alias("employment"),
        wire["description"].alias("description"),
        wire["key_skills"].alias("key_skills"),
        wire["employer"].alias("employer"),
        wire["created_at"].alias("created_at"),
    ]


def parse_page_wire(body: Column) -> Column:
    """The raw wire struct of a search response page."""
    return F.from_json(body, PAGE_WIRE, _PARSE_OPTIONS)


def page_item_ids(wire: Column) -> Column:
    """Item ids of a parsed page as ``array<bigint>``; non-integer ids are null."""
    return F.transform(wire["items"], lambda item: to_long(item["id"]))
