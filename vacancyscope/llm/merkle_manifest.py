"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of a group, in order, are the leaves of a binary hash tree; the roots
of the groups' trees are the leaves of a last one. A node alone in its pair is
hashed alone. A proof holds what stands left and right of a row's own digest at
every level, so that hashing upwards from the row gives the root.

Proofs are found by pointer jumping. At first every node knows the one step to
its parent; each round joins the nodes with their furthest known ancestors and
appends the ancestors' steps, which doubles the distance covered. Nodes that no
leaf can reach in later rounds are left out, so the table halves as it widens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope import workspace
from vacancyscope.llm.arrow_groups import sorted_groups

# One task hashes this many levels above a stretch of 2 ** LEVELS nodes.
LEVELS = 10
# Up to so many ancestors are sent to all tasks; more of them spread over many join keys.
FEW = 20_000

_STEPS = "array<struct<left: binary, right: binary>>"
_NODE = "tree long, level int, place long, digest binary, steps " + _STEPS + ", last boolean, open boolean"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, as lowercase hex.

    Each value counts as its length in UTF-8 bytes, a colon and its text, null
    as a hyphen, so that no two different rows give the same input.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that hashing upwards from ``leaf`` along ``proof`` gives."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(
        F.concat(F.lower(F.hex(step["left"])), digest, F.lower(F.hex(step["right"]))), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings that a proof names, from the leaf to the root."""
    siblings = F.transform(proof, lambda step: F.lower(F.concat(F.hex(step["left"]), F.hex(step["right"]))))
    return F.sha2(F.array_join(siblings, ""), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (ascending with the group), ``place`` in the group from 0, and the group's ``size``.

    Rows are sorted in ranges, so a group of any size spreads over many tasks;
    only the number of rows per range and group is summed up.
    """
    ordered = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
               .withColumn("seat", F.monotonically_increasing_id())
               .withColumn("stretch", F.shiftright("seat", 33)).checkpoint())
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (ordered.groupBy(F.col(group).alias("group"), F.col("stretch").alias("of"))
                 .agg(F.min("seat").alias("first"), F.count(F.lit(1)).alias("n"))
                 .select("group", "of", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                         (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("base")))
    return (ordered.join(stretches, F.col(group).eqNullSafe(F.col("group")) & (F.col("stretch") == F.col("of")))
            .select(*rows.columns, "tree", (F.col("seat") - F.col("base")).alias("place"), "size"))


def _hash_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of up to ``LEVELS`` levels above each stretch, with their step towards the parent."""
    for (tree, stretch), rows in sorted_groups(batches, 2):
        level, size = rows[0][1], rows[0][2]
        digests = [row[3] for row in rows]
        found = []
        first = stretch << LEVELS
        for _ in range(LEVELS):
            if size == 1:
                break
            texts = [digest.hex() for digest in digests]
            for at, digest in enumerate(digests):
                sibling = digests[at ^ 1] if at ^ 1 < len(digests) else b""
                step = {"left": sibling, "right": b""} if at & 1 else {"left": b"", "right": sibling}
                found.append((tree, level, first + at, digest, [step], size == 2, False))
            digests = [hashlib.sha256("".join(texts[at:at + 2]).encode()).digest() for at in range(0, len(texts), 2)]
            level, size, first = level + 1, (size + 1) // 2, first >> 1
        found += [(tree, level, first + at, digest, None, False, size > 1) for at, digest in enumerate(digests)]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(),
                 pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)],
                                         ["tree", "level", "place", "digest", "steps", "last", "open"])


def _trees(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``place``, ``size``, ``digest``); roots have no steps."""
    sizes = leaves.groupBy("tree").agg(F.max("size").alias("all"))
    top = leaves.select("tree", "place", F.lit(0).alias("level"), "size", "digest")
    whole = None
    while True:
        stretch = F.shiftright("place", LEVELS)
        nodes = (top.select("tree", stretch.alias("stretch"), "place", "level", "size", "digest")
                 .repartition("tree", "stretch").sortWithinPartitions("tree", "stretch", "place")
                 .mapInArrow(_hash_up, _NODE).checkpoint())
        closed = nodes.filter("not open")
        whole = closed if whole is None else whole.union(closed)
        still = nodes.filter("open")
        if still.isEmpty():
            return whole.drop("open")
        width = F.expr("shiftleft(1L, level)")
        top = (still.join(sizes, "tree")
               .select("tree", "place", "level", F.ceil(F.col("all") / width).alias("size"), "digest"))


def _proofs(steps: DataFrame, leaves: int, trees: int) -> DataFrame:
    """``tree``, ``place``, ``steps`` and ``subroot`` of the leaves, from the single steps of all nodes."""
    depth = steps.agg(F.max("level")).first()[0] or 0
    jump = 1
    while jump <= depth:
        upper = (steps.filter(F.col("level") % (2 * jump) == jump)
                 .select(F.col("tree").alias("in"), F.col("level").alias("at"), F.col("place").alias("above"),
                         F.col("steps").alias("further"), F.col("subroot").alias("top")))
        if 2 * (leaves >> jump) + depth * trees <= FEW:
            upper = F.broadcast(upper)
        lower = steps.filter(F.col("level") % (2 * jump) == 0)
        steps = (lower.join(upper, (F.col("tree") == F.col("in")) & (F.col("level") + jump == F.col("at"))
                            & (F.shiftright("place", jump) == F.col("above")), "left")
                 .select("tree", "level", "place", F.concat("steps", F.coalesce("further", F.array())).alias("steps"),
                         F.coalesce("subroot", "top").alias("subroot")).checkpoint())
        jump *= 2
    return steps.select("tree", "place", "steps", "subroot")


def manifest(rows: DataFrame, group_col: str, order_cols: list[str], leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` (lowercase hex) and ``proof``, the steps from the leaf to the root.

    ``leaf_col`` holds each row's digest as hex (see :func:`leaf_digest`). The
    trees of the groups follow each other in ascending order, the null group
    first; inside a group rows ascend by ``order_cols``, then by digest, nulls
    first. Rows that are equal in all of these are leaves side by side. A single
    row is its own root and has an empty proof; no rows give no rows.
    """
    workspace.ensure_checkpoint_dir(rows.sparkSession)
    named = rows.select(F.struct(*rows.columns).alias("row"), F.col(group_col).alias("_group"),
                        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order_cols)],
                        F.unhex(leaf_col).alias("digest"))
    leaves = _numbered(named, "_group", [*[f"_order{i}" for i in range(len(order_cols))], "digest"]).checkpoint()
    nodes = _trees(leaves)
    subroots = _numbered(nodes.filter("steps is null").select("tree", "digest").withColumnRenamed("tree", "of_tree")
                         .withColumn("_all", F.lit(0)), "_all", ["of_tree"]).checkpoint()
    n_leaves, n_trees = leaves.count(), subroots.count()

    def single_steps(found: DataFrame) -> DataFrame:
        # A root is a leaf at the same time where its tree has only one.
        alone = F.col("steps").isNull() & (F.col("level") == 0)
        return (found.filter(F.col("steps").isNotNull() | alone)
                .select("tree", "level", "place", "digest", F.coalesce("steps", F.array().cast(_STEPS)).alias("steps"),
                        (F.col("last") | alone).alias("last")))

    crown = _trees(subroots)
    root = crown.filter("steps is null").select(F.lower(F.hex("digest")).alias("root"))
    above = (_proofs(single_steps(crown).withColumn("subroot", F.lit(None).cast("binary")), n_trees, 1)
             .join(subroots.select("place", "of_tree", "digest"), "place")
             .select(F.col("of_tree").alias("below"), F.col("steps").alias("rest"), F.col("digest").alias("subroot")))
    steps = single_steps(nodes)
    ends = (steps.filter("last").join(above, F.col("tree") == F.col("below"))
            .select("tree", "level", "place", F.concat("steps", "rest").alias("steps"), "subroot"))
    inner = steps.filter("not last").select("tree", "level", "place", "steps", F.lit(None).cast("binary").alias("subroot"))
    proofs = _proofs(inner.union(ends).checkpoint(), n_leaves, n_trees)
    # The root is one row.
    return (leaves.select("row", "tree", "place").join(proofs, ["tree", "place"]).crossJoin(F.broadcast(root))
            .select("row.*", F.lower(F.hex("subroot")).alias("subroot"), "root", F.col("steps").alias("proof")))
