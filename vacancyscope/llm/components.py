"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Every round gives each node the smallest root among its neighbours, then
    follows that root's own root, so the distance covered grows with each round.
    Each round ends in a checkpoint: a lost executor costs one round at most.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")).checkpoint()
    while True:
        near = (both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near")))
        nearer = (roots.join(near, F.col("node") == F.col("a"))
                  .select("node", F.col("root").alias("before"), F.least("root", "near").alias("root")))
        above = roots.select(F.col("node").alias("above"), F.col("root").alias("top"))
        jumped = (nearer.join(above, F.col("root") == F.col("above"))
                  .select("node", "before", F.least("root", "top").alias("root")).checkpoint())
        roots = jumped.select("node", "root")
        if jumped.filter("root <> before").isEmpty():
            return roots
