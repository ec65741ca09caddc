"""Skills that vacancies name in their title or description.

The vocabulary is learned from the data: every skill that any vacancy lists.
All skills are looked up at once by an automaton over the vocabulary, so a text
is read once whatever the number of skills, and no vacancy is ever paired with
skills that it does not name. A vocabulary too large for one automaton is taken
in blocks, each against all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of skill names in one automaton; it takes some hundred bytes for each.
BLOCK_CHARS = 1_000_000


def normal_form(text: Column) -> Column:
    """Lower case, with one space for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def vocabulary(vacancies: DataFrame) -> DataFrame:
    """``skill``: the normal form of every listed skill name, once."""
    names = vacancies.select(F.explode("key_skills.name").alias("name")).filter("name is not null").distinct()
    return names.select(normal_form(F.col("name")).alias("skill")).filter("skill <> ''").distinct()


def _word_character(text: str, at: int) -> bool:
    return 0 <= at < len(text) and (text[at].isalpha() or text[at].isdecimal())


def named_in(automaton: ahocorasick.Automaton, text: str | None) -> set[str]:
    """The skills that stand in ``text`` with no letter or digit directly before or after them."""
    return {skill for last, skill in automaton.iter(text or "")
            if not _word_character(text, last + 1) and not _word_character(text, last - len(skill))}


def _search(skills: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for skill in skills:
            automaton.add_word(skill, skill)
        automaton.make_automaton()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for key, title, description, listed in zip(*(c.to_pylist() for c in batch.slice(at, 512).columns)):
                    in_title, in_description = named_in(automaton, title), named_in(automaton, description)
                    own = set(listed or ())
                    rows += [(key, skill, skill in in_title, skill in in_description, skill in own)
                             for skill in in_title | in_description]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(columns, (pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()))],
                    ["id", "skill", "in_title", "in_description", "listed"])
    return search


def skills_in_text(vacancies: DataFrame, skills: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per vacancy and skill of ``skills`` (see :func:`vocabulary`) that its title or description names.

    Returns ``id, skill, in_title, in_description, listed``; ``listed`` tells
    whether the vacancy's own list has the skill. Tags of the description count
    as spaces. Overlapping skills all count; texts and skills are compared in
    normal form, with accents and punctuation as they are.
    """
    texts = vacancies.select(
        "id", normal_form(F.col("name")).alias("title"),
        normal_form(F.regexp_replace("description", "<[^>]*>", " ")).alias("description"),
        F.transform("key_skills", lambda skill: normal_form(skill["name"])).alias("listed"))
    chars = skills.agg(F.sum(F.char_length("skill"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    found = None
    for block in range(max(blocks, 1)):
        # At most about ``block_chars`` characters reach the driver at once.
        part = [row.skill for row in skills.filter(F.pmod(F.xxhash64("skill"), F.lit(max(blocks, 1))) == block).collect()]
        rows = texts.mapInArrow(_search(part), "id long, skill string, in_title boolean, in_description boolean, listed boolean")
        found = rows if found is None else found.unionAll(rows)
    return found
