"""Approximate skill statistics with bounded aggregation state.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Skill demand uses a count-min sketch built as an ordinary grouped
  aggregation: every mention adds one to ``depth`` cells (one per hash row,
  ``width`` cells per row), so the sketch is at most ``depth * width`` groups
  however many mentions or names the store holds.  Map-side partial
  aggregation folds each task's mentions into at most that many rows before
  the shuffle, which also absorbs any number of repeats of a hot skill.

A name's estimate is the smallest of its ``depth`` cells.  It never
undercounts, and with ``width = 8192`` and ``depth = 7`` it overcounts by
more than 0.1% of all mentions with probability below one in a million per
name (each row's expected excess is ``N / width``; Markov's bound per row
is 0.12 and the rows are independent).  The sketch is looked up by position in
one array of all its cells, whose size is fixed by ``depth * width`` (about
57 thousand entries), so broadcasting it is bounded.

The top-k report refines the sketch: the k names with the largest estimates are
counted exactly, and then every name whose estimate reaches the smallest of
those counts, so the report is exact while the exact passes only touch candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyscope.operators import reports, stats
from vacancyscope.workspace import ensure_checkpoint_dir

SKETCH_WIDTH = 8192
SKETCH_DEPTH = 7
DISTINCT_RSD = 0.01


def sketch_cells(value: Column, depth: int = SKETCH_DEPTH, width: int = SKETCH_WIDTH) -> Column:
    """``array<bigint>``: the sketch cell of ``value`` in each hash row."""
    return F.array(*[F.lit(row * width) + F.pmod(F.xxhash64(F.lit(row), value), F.lit(width))
                     for row in range(depth)])


def approx_distinct_skills(vacancies: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: ``distinct_skills``, an estimate of the distinct exact skill names."""
    names = vacancies.select(F.explode(F.transform("key_skills", lambda s: s["name"])).alias("name"))
    return names.agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("distinct_skills"))


def approx_distinct_listed_per_day(kept: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per load and day with a kept page: estimated distinct listed ids."""
    ids = kept.select("load_id", "day", F.explode_outer("item_ids").alias("request_id"))
    return (ids.groupBy("load_id", "day")
            .agg(F.approx_count_distinct("request_id", rsd).cast("bigint").alias("distinct_listed")))


def _sketch_tally(vacancies: DataFrame, depth: int, width: int) -> DataFrame:
    """One aggregation holding the list count, the sketch cells and the names.

    ``kind`` 0 is the number of vacancies with a skill list, 1 a skill name
    (its support), 2 a sketch cell with its count.
    """
    entry = "struct<kind:int,name:string,cell:bigint>"
    base = F.array(F.struct(F.lit(0).alias("kind"), F.lit(None).cast("string").alias("name"),
                            F.lit(None).cast("bigint").alias("cell")))

    def per_skill(s: Column) -> Column:
        name = s["name"]
        own = F.array(F.struct(F.lit(1).alias("kind"), name.alias("name"),
                               F.lit(None).cast("bigint").alias("cell")))
        cells = F.transform(sketch_cells(name, depth, width),
                            lambda c: F.struct(F.lit(2).alias("kind"), F.lit(None).cast("string").alias("name"),
                                               c.alias("cell")))
        return F.when(name.isNotNull(), F.concat(own, cells)).otherwise(F.array().cast(f"array<{entry}>"))

    skills = F.flatten(F.transform("key_skills", lambda s: per_skill(F.coalesce(
        s, F.struct(F.lit(None).cast("string").alias("name"))))))
    entries = F.when(F.col("key_skills").isNotNull(), F.concat(base, skills))
    # ``kind`` is returned as an aggregate output so that the consumers'
    # filters on it stay above the aggregation and share its shuffle.
    return (vacancies.select(F.explode(entries).alias("e"))
            .groupBy(F.col("e")["kind"].alias("_kind_key"), F.col("e")["name"].alias("name"),
                     F.col("e")["cell"].alias("cell"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("e")["kind"]).alias("kind")))


def _estimates(tally: DataFrame, depth: int, width: int) -> DataFrame:
    """``keyword, estimate, lists``: sketch estimates of mention counts per name."""
    lists = tally.where(F.col("kind") == 0).select(F.col("n").alias("lists"))
    # Exactly depth * width cells in order, those without mentions too, as one bounded array.
    unused = tally.sparkSession.range(depth * width).select(F.col("id").alias("cell"), F.lit(0).cast("long").alias("n"))
    table = (tally.where(F.col("kind") == 2).select("cell", "n").union(unused)
             .groupBy("cell").agg(F.sum("n").alias("n"))
             .agg(F.array_sort(F.collect_list(F.struct("cell", "n")))["n"].alias("_cells")))
    # Referencing ``n`` keeps this branch's aggregation identical to the other
    # two, so all three read one shuffle of one scan.
    names = tally.where((F.col("kind") == 1) & (F.col("n") > 0)).select(F.col("name").alias("keyword"))
    estimate = F.array_min(F.transform(sketch_cells(F.col("keyword"), depth, width),
                                       lambda c: F.get(F.col("_cells"), c.cast("int"))))
    return (names.crossJoin(F.broadcast(table)).crossJoin(F.broadcast(lists))
            .select("keyword", estimate.alias("estimate"), "lists"))


def approx_skill_demand(vacancies: DataFrame, depth: int = SKETCH_DEPTH,
                        width: int = SKETCH_WIDTH) -> DataFrame:
    """``keyword, count``: sketch-estimated skill demand for every present name."""
    est = _estimates(_sketch_tally(vacancies, depth, width), depth, width)
    return est.select("keyword", stats.percent(F.col("estimate"), F.col("lists")).alias("count"))


def approx_skill_report(vacancies: DataFrame, k: int = reports.DEFAULT_K,
                        depth: int = SKETCH_DEPTH, width: int = SKETCH_WIDTH) -> DataFrame:
    """Top ``k`` skills: sketch candidates, recounted exactly.

    The ``k`` names with the largest estimates are counted first. The true
    ``k``-th count is no less than the smallest of theirs, and estimates never
    undercount, so names with a smaller estimate cannot belong to the top
    ``k``. Mentions are filtered before each aggregation, so the exact passes
    shuffle candidate counts only.
    """
    # The estimates (one row per distinct name) feed three consumers; a
    # reliable checkpoint computes them once and cuts the lineage to the scan.
    ensure_checkpoint_dir(vacancies.sparkSession)
    est = _estimates(_sketch_tally(vacancies, depth, width), depth, width).checkpoint()
    mentions = vacancies.select(F.explode(F.transform("key_skills", lambda s: s["name"])).alias("name"))

    def counted(names: DataFrame) -> DataFrame:
        return (mentions.where(F.col("name").isNotNull())
                .join(names.select(F.col("keyword").alias("name")), "name", "left_semi")
                .groupBy("name").agg(F.count(F.lit(1)).alias("n")))

    lists = est.agg(F.first("lists").alias("_lists"))
    least = counted(est.orderBy(F.col("estimate").desc()).limit(k)).agg(F.min("n").alias("_least"))
    recounted = counted(est.crossJoin(F.broadcast(least)).where(F.col("estimate") >= F.col("_least")))
    return reports.top_k(recounted.crossJoin(F.broadcast(lists)).select(
        F.col("name").alias("keyword"), stats.percent(F.col("n"), F.col("_lists")).alias("count")), k)
