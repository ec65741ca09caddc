"""The three vacancy statistics and their building blocks.

* Label counts: vacancies per work schedule or experience level name.
* Skill demand: mentions of each skill per 100 vacancies that carry a skill
  list.  The base ``D`` counts every non-null ``key_skills`` list, empty
  lists included; a skill listed twice in one vacancy counts twice, so a
  value can exceed 100; the value is ``(n / D) * 100`` in that order.

Labels are compared exactly (no trimming, case folding or normalisation).
A present struct or list element without a name is skipped; ``strict=True``
fails the job on such rows instead.

Every statistic is one scan and one hash aggregation with map-side partial
aggregation, so a label that holds most rows is combined inside each task
before the shuffle.  Skill demand takes its base from the same aggregation
(a marker row per vacancy with a list), so the column is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.workspace import ensure_checkpoint_dir

LABEL_FIELDS = ("schedule", "experience")


def _label_key(vacancies: DataFrame, field: str, strict: bool) -> tuple[DataFrame, Column]:
    """Rows that carry a label and the label expression.

    In strict mode a present struct without a name raises instead of being
    skipped; the check sits in the grouping key so it cannot be pruned away.
    """
    if field not in LABEL_FIELDS:
        raise ValueError(f"unknown label field {field!r}")
    name = F.col(field)["name"]
    if strict:
        key = F.coalesce(name, F.raise_error(F.lit(f"{field} present without a name")).cast("string"))
        return vacancies.where(F.col(field).isNotNull()), key
    return vacancies.where(F.col(field).isNotNull() & name.isNotNull()), name


def label_values(vacancies: DataFrame, field: str, strict: bool = False) -> DataFrame:
    """``id`` and the label name of every vacancy that has one."""
    rows, key = _label_key(vacancies, field, strict)
    return rows.select("id", key.alias(f"{field}_name"))


def label_counts(vacancies: DataFrame, field: str, group_cols: Sequence[str] = (),
                 strict: bool = False) -> DataFrame:
    """Vacancies per exact ``<field>.name``; rows without a name are skipped.

    Returns ``keyword string, count bigint`` (plus ``group_cols`` first).
    """
    rows, key = _label_key(vacancies, field, strict)
    return rows.groupBy(*group_cols, key.alias("keyword")).agg(F.count(F.lit(1)).alias("count"))


def skill_mentions(vacancies: DataFrame) -> DataFrame:
    """One row per named skill element: ``id, position, skill``.

    ``position`` is the zero-based place in the list, counting skipped
    (null) elements; null and empty lists give no rows.
    """
    return (vacancies.select("id", F.posexplode("key_skills").alias("position", "element"))
            .where(F.col("element").isNotNull() & F.col("element")["name"].isNotNull())
            .select("id", F.col("position").cast("int").alias("position"),
                    F.col("element")["name"].alias("skill")))


def skill_mention_counts(vacancies: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mentions per exact skill name, repeats within a list counted."""
    names = vacancies.select(*group_cols, F.explode(
        F.transform("key_skills", lambda s: s["name"])).alias("keyword"))
    return (names.where(F.col("keyword").isNotNull())
            .groupBy(*group_cols, "keyword").agg(F.count(F.lit(1)).alias("mentions")))


def skill_denominator(vacancies: DataFrame) -> DataFrame:
    """One row: vacancies whose ``key_skills`` is not null (empty lists count)."""
    return vacancies.agg(F.count("key_skills").alias("with_skill_list"))


def _skill_entries(strict: bool) -> Column:
    """Per vacancy: a base marker plus one entry per skill element."""
    marker = F.struct(F.lit(True).alias("base"), F.lit(None).cast("string").alias("name"))
    def entry(s: Column) -> Column:
        name = s["name"]
        if strict:
            name = F.coalesce(name, F.raise_error(F.lit("skill element without a name")).cast("string"))
        return F.struct(F.lit(False).alias("base"), name.alias("name"))
    return F.when(F.col("key_skills").isNotNull(),
                  F.concat(F.array(marker), F.transform("key_skills", entry)))


def skill_tally(vacancies: DataFrame, group_cols: Sequence[str] = (),
                strict: bool = False) -> DataFrame:
    """Mentions per skill and the list count, from one scan and one aggregation.

    Rows with ``base = true`` hold the number of vacancies with a skill list;
    the others hold ``(name, count)`` mention counts.  ``base`` is also
    returned as an aggregate output, so filters on it stay above the
    aggregation and both branches of a consumer share one shuffle.
    """
    entries = vacancies.select(*group_cols, F.explode(_skill_entries(strict)).alias("e"))
    return (entries.where(F.col("e")["base"] | F.col("e")["name"].isNotNull())
            .groupBy(*group_cols, F.col("e")["base"].alias("_base_key"), F.col("e")["name"].alias("name"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("e")["base"]).alias("base"))
            .drop("_base_key"))


def percent(n: Column, d: Column) -> Column:
    """``(n / d) * 100`` in double precision, dividing first."""
    return (n.cast("double") / d.cast("double")) * F.lit(100.0)


def demand_from_tally(tally: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Skill demand rows from a :func:`skill_tally` result.

    Globally the list count is one row, broadcast to the mention rows.  Per
    group it is joined to the group's rows: one small row per group, so a group
    with a large vocabulary is not gathered in one task.
    """
    if group_cols:
        lists = tally.where(F.col("base")).select(*group_cols, F.col("n").alias("_lists"))
        mentions = tally.where(~F.col("base")).select(*group_cols, F.col("name").alias("keyword"), "n")
        return (mentions.join(lists, list(group_cols))
                .select(*group_cols, "keyword", percent(F.col("n"), F.col("_lists")).alias("count")))
    base = tally.where(F.col("base")).select(F.col("n").alias("_lists"))
    mentions = tally.where(~F.col("base")).select(F.col("name").alias("keyword"), F.col("n").alias("_mentions"))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    return (mentions.crossJoin(F.broadcast(base))
            .select("keyword", percent(F.col("_mentions"), F.col("_lists")).alias("count")))


def skill_demand(vacancies: DataFrame, group_cols: Sequence[str] = (),
                 strict: bool = False) -> DataFrame:
    """Skill demand: ``keyword string, count double`` (plus ``group_cols`` first)."""
    tally = skill_tally(vacancies, group_cols, strict)
    if group_cols:
        # Both sides of the join read the small tally; without the checkpoint each would build it from the vacancies.
        ensure_checkpoint_dir(vacancies.sparkSession)
        tally = tally.checkpoint()
    return demand_from_tally(tally, group_cols)


def stat_entries(strict: bool = False) -> Column:
    """What one vacancy adds to the three statistics: an array of ``stat`` and ``name``.

    Beside ``skill``, ``schedule`` and ``experience``, a ``skill_base`` entry
    without a name stands for a skill list. ``strict=True`` fails on a present
    label or skill element without a name.
    """
    def label(stat: str) -> Column:
        name = F.col(stat)["name"]
        if strict:
            name = F.when(F.col(stat).isNotNull(), F.coalesce(
                name, F.raise_error(F.lit(f"{stat} present without a name")).cast("string")))
        return F.array(F.struct(F.lit(stat).alias("stat"), name.alias("name")))

    def skill_name(s: Column) -> Column:
        if strict:
            return F.coalesce(s["name"], F.raise_error(F.lit("skill element without a name")).cast("string"))
        return s["name"]

    skill_marker = F.struct(F.lit("skill_base").alias("stat"), F.lit(None).cast("string").alias("name"))
    skills = F.when(
        F.col("key_skills").isNotNull(),
        F.concat(F.array(skill_marker),
                 F.transform("key_skills", lambda s: F.struct(F.lit("skill").alias("stat"),
                                                              skill_name(s).alias("name")))))
    return F.concat(F.coalesce(skills, F.array().cast("array<struct<stat:string,name:string>>")),
                    label("schedule"), label("experience"))


def stats_from_tally(tally: DataFrame) -> DataFrame:
    """All three statistics from ``stat, keyword, n``, the number of each of the :func:`stat_entries`."""
    base = tally.where(F.col("stat") == "skill_base").select(F.col("n").alias("_lists"))
    skills_out = (tally.where(F.col("stat") == "skill").crossJoin(F.broadcast(base))
                  .select("stat", "keyword", percent(F.col("n"), F.col("_lists")).alias("count")))
    labels_out = (tally.where(F.col("stat").isin(*LABEL_FIELDS))
                  .select("stat", "keyword", F.col("n").cast("double").alias("count")))
    return skills_out.unionByName(labels_out)


def all_stats(vacancies: DataFrame, strict: bool = False) -> DataFrame:
    """All three statistics from one scan and one aggregation.

    Returns ``stat, keyword, count double`` with ``stat`` one of
    ``skill``, ``schedule`` or ``experience``.  ``strict=True`` fails the
    job on a present label or skill element without a name.
    """
    # ``stat`` comes back as an aggregate output so the branch filters on the
    # tally are not pushed under the aggregation: all branches reuse one shuffle.
    tally = (vacancies.select(F.explode(stat_entries(strict)).alias("e"))
             .where((F.col("e")["stat"] == "skill_base") | F.col("e")["name"].isNotNull())
             .groupBy(F.col("e")["stat"].alias("_stat_key"), F.col("e")["name"].alias("keyword"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("e")["stat"]).alias("stat")))
    return stats_from_tally(tally)


def strict_label_violations(vacancies: DataFrame) -> DataFrame:
    """Present labels that lack a name: ``id, field, position``.

    ``schedule`` / ``experience`` structs present with a null name give a row
    with a null position; a null ``key_skills`` element or element name gives
    a row with its zero-based position.  Strict statistics fail exactly when
    this is not empty.
    """
    def label(field: str) -> Column:
        return F.when(F.col(field).isNotNull() & F.col(field)["name"].isNull(),
                      F.array(F.struct(F.lit(field).alias("field"),
                                       F.lit(None).cast("int").alias("position"))))

    empty = F.array().cast("array<struct<field:string,position:int>>")
    skill_bad = F.filter(
        F.transform("key_skills", lambda s, i: F.when(
            s.isNull() | s["name"].isNull(),
            F.struct(F.lit("key_skills").alias("field"), i.cast("int").alias("position")))),
        lambda x: x.isNotNull())
    entries = F.concat(F.coalesce(label("schedule"), empty), F.coalesce(label("experience"), empty),
                       F.coalesce(skill_bad, empty))
    return (vacancies.select("id", F.explode(entries).alias("v"))
            .select("id", F.col("v")["field"].alias("field"), F.col("v")["position"].alias("position")))
