"""Top-k reports over a statistic, pie-chart shares and JSON encoding.

A report is the ``k`` rows with the largest ``count``, ties broken by
``keyword`` in ascending binary order, numbered by ``rank`` from 1.  The
global report plans as ``TakeOrderedAndProject``: each task keeps its own
top ``k`` and only ``k`` rows per task reach the final merge, so the full
statistic is never sorted or gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 50


def top_k(stat: DataFrame, k: int = DEFAULT_K, group_cols: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest rows of ``stat`` (per group), with ``rank`` first.

    ``stat`` needs ``keyword`` and ``count``.  Per-group reports use a ranked
    window whose filter Spark turns into a partial group limit before the
    shuffle.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    order = [F.col("count").desc(), F.col("keyword").asc()]
    rest = [c for c in stat.columns if c not in (*group_cols, "keyword", "count")]
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        ranked = stat.withColumn("rank", F.row_number().over(w).cast("int"))
        return ranked.where(F.col("rank") <= k).select(*group_cols, "rank", "keyword", "count", *rest)
    top = stat.orderBy(*order).limit(k)
    # At most k rows remain, so the single-partition window and sort are bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "keyword", "count", *rest).orderBy("rank")


def with_share(report: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each row's percentage of the report's total count.

    This is the slice size a pie chart of the report shows.  It is computed
    over the reported rows only (at most ``k`` per group).
    """
    total = F.sum("count").over(Window.partitionBy(*group_cols))
    return report.withColumn("share", (F.col("count").cast("double") / total) * F.lit(100.0))


def as_json(report: DataFrame) -> DataFrame:
    """Encode each report row as ``{"keyword": ..., "count": ...}`` text.

    ``count`` stays a JSON number (an integer for label counts, a double for
    skill demand); quotes, backslashes and control characters in the keyword
    are escaped.
    """
    keep = [c for c in report.columns if c not in ("keyword", "count")]
    return report.select(*keep, F.to_json(F.struct("keyword", "count")).alias("json"))
