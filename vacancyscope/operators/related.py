"""Which skills are asked for together, and what pays for them.

Both statistics count in place: pairs and salaries are combined within each task
before they are shuffled, so a skill that most vacancies name costs no more than
one row per task and partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def related_skills(vacancies: DataFrame) -> DataFrame:
    """``keyword, related, vacancies, share, lift`` for every two skills that some vacancy names together.

    ``share`` is the percentage of the vacancies naming ``keyword`` that name
    ``related`` too; ``lift`` compares that with ``related`` among all vacancies
    with a skill list. Repeats within a list count once.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform("key_skills", lambda s: s["name"]), lambda n: n.isNotNull())))
    named = vacancies.select(names.alias("names"))
    # Each skill with itself and those after it; the pair with itself counts the skill's own vacancies.
    pairs = (named.select("names", F.posexplode("names").alias("at", "first"))
             .select("first", F.explode(F.slice("names", F.col("at") + 1, F.size("names"))).alias("second"))
             .groupBy("first", "second").agg(F.count(F.lit(1)).alias("both")))
    single = pairs.filter(F.col("first") == F.col("second"))
    double = pairs.filter(F.col("first") != F.col("second"))
    lists = vacancies.agg(F.count("key_skills").alias("lists"))
    counted = (double.join(single.select("first", F.col("both").alias("n_first")), "first")
               .join(single.select("second", F.col("both").alias("n_second")), "second")
               .crossJoin(F.broadcast(lists)))   # one row
    each_way = F.explode(F.array(
        F.struct(F.col("first").alias("keyword"), F.col("second").alias("related"), F.col("n_first").alias("n")),
        F.struct(F.col("second").alias("keyword"), F.col("first").alias("related"), F.col("n_second").alias("n"))))
    both = F.col("both").cast("double")
    return (counted.select("both", (both * F.col("lists") / (F.col("n_first").cast("double") * F.col("n_second"))).alias("lift"),
                           each_way.alias("way"))
            .select("way.keyword", "way.related", F.col("both").alias("vacancies"),
                    (both / F.col("way.n") * 100).alias("share"), "lift"))


def salary_stat(vacancies: DataFrame) -> DataFrame:
    """``stat, keyword, currency, vacancies, median_from, median_to`` per skill, schedule and experience level.

    Vacancies without a salary or currency are left out; each counts once for
    every label. The medians are exact: Spark merges counts of equal salaries,
    not the salaries of all vacancies.
    """
    def label(stat: str, name: Column) -> Column:
        return F.struct(F.lit(stat).alias("stat"), name.alias("keyword"))

    skills = F.transform(F.array_distinct(F.coalesce(F.col("key_skills")["name"], F.array())), lambda name: label("skill", name))
    labels = F.concat(skills, F.array(*[label(field, F.col(field)["name"]) for field in ("schedule", "experience")]))
    return (vacancies.filter("salary.currency is not null")
            .select(F.explode(labels).alias("label"), "salary").filter("label.keyword is not null")
            .groupBy("label.stat", "label.keyword", "salary.currency")
            .agg(F.count(F.lit(1)).alias("vacancies"), F.percentile("salary.from", 0.5).alias("median_from"),
                 F.percentile("salary.to", 0.5).alias("median_to")))
