"""Who is hiring for what, and which skills gain or lose demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.operators import stats
from vacancyscope.operators.reports import DEFAULT_K
from vacancyscope.workspace import ensure_checkpoint_dir


def employer_profile(vacancies: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every employer's vacancies, share of the market, number of places and ``k`` most demanded skills.

    Employers are told apart by their exact id; vacancies without one are left
    out, also from the shares. ``name`` is the one in the employer's greatest
    vacancy id. ``skills`` are sorted by mentions, then name. Counting combines
    rows inside each task and each task passes on ``k`` skills of an employer at
    most, so one that has most of the vacancies is not gathered in one place.
    """
    ensure_checkpoint_dir(vacancies.sparkSession)
    rows = vacancies.where(F.col("employer")["id"].isNotNull()).withColumn("employer_id", F.col("employer")["id"])
    employers = (rows.groupBy("employer_id")
                 .agg(F.max(F.struct("id", F.col("employer")["name"].alias("name")))["name"].alias("name"),
                      F.count(F.lit(1)).alias("vacancies"), F.count_distinct(F.col("area")["id"]).alias("areas"))
                 .checkpoint())
    total = employers.agg(F.sum("vacancies").alias("total"))
    order = Window.partitionBy("employer_id").orderBy(F.col("mentions").desc(), "keyword")
    demanded = (stats.skill_mention_counts(rows, ["employer_id"])
                .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
                .groupBy("employer_id")
                .agg(F.array_sort(F.collect_list(F.struct("place", "keyword", F.col("mentions").alias("count")))).alias("ranked")))
    skills = F.transform("ranked", lambda s: F.struct(s["keyword"].alias("keyword"), s["count"].alias("count")))
    return (employers.join(demanded, "employer_id", "left").crossJoin(F.broadcast(total))
            .select("employer_id", "name", "vacancies", stats.percent(F.col("vacancies"), F.col("total")).alias("share"), "areas",
                    F.coalesce(skills, F.array().cast("array<struct<keyword:string,count:bigint>>")).alias("skills")))


def skill_trend(vacancies: DataFrame) -> DataFrame:
    """Each skill's demand in every month, and its change from the calendar month before.

    Returns ``month`` (``YYYY-MM``, as ``created_at`` is written), ``keyword``,
    ``count`` (mentions per 100 vacancies with a skill list, 0 if the month does
    not name the skill) and ``change``, null if the month before has no
    vacancies. Vacancies without a skill list or a readable month are left out.
    """
    ensure_checkpoint_dir(vacancies.sparkSession)
    month = F.substring("created_at", 1, 7)
    rows = vacancies.where(month.rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")).withColumn("month", month)
    tally = stats.skill_tally(rows, ["month"]).checkpoint()
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    months = tally.where("base").select("month", F.col("n").alias("lists"), number.alias("number"))
    before = months.select(F.col("month").alias("month_before"), F.col("lists").alias("lists_before"),
                           (F.col("number") + 1).alias("number"))
    # The form of a month allows 120,000 of them, so they are small enough to send to every task.
    months = months.join(before, "number", "left")
    by_skill = (tally.where(~F.col("base")).groupBy(F.col("name").alias("keyword"))
                .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("mentions")))

    def demand(when: str, lists: str) -> Column:
        return stats.percent(F.coalesce(F.try_element_at("mentions", F.col(when)), F.lit(0)), F.col(lists))

    count = demand("month", "lists")
    return (by_skill.crossJoin(F.broadcast(months))
            .select("month", "keyword", count.alias("count"),
                    F.when(F.col("month_before").isNotNull(), count - demand("month_before", "lists_before")).alias("change")))
