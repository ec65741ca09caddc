"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot. A summary of each cell
(its radius and the smallest distances to its pivot) bounds the inner product of
a query with any vector inside, from above and from below. The bounds from below
tell what a query's answers reach at least; only cells that can reach that get a
copy of the query. Each cell is searched where its vectors are, large cells in
blocks, and the best of all cells are the exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyscope.llm.arrow_groups import sorted_groups


def _matrix(packed: list[bytes], width: int = 0) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    vectors = [np.frombuffer(v, np.float64) for v in packed]
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _packed(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and the vector as bytes of doubles, without rows that lack an id or a finite number."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.values.to_numpy(zero_copy_only=False).tobytes() for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["id", "vector"])

    return (rows.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>"))
            .mapInArrow(pack, "id long, vector binary"))


def nearest_vectors(queries: DataFrame, data: DataFrame, k: int = 5, pivots: int = 64, block: int = 16384,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``data`` with the greatest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; equal
    scores go to the smaller id. Rows with the query's own id are not its
    answers. Vectors that are null or hold null or non-finite numbers take no
    part; a shorter vector counts as ending in zeros. A query that is repeated
    is asked once; repeated data rows each count. Fewer than ``k`` rows of data
    give fewer answers. Scores are exact for whole numbers below 2**53.

    ``pivots`` vectors, chosen by a hash of their ids, reach the driver, and a
    summary row for each; they steer where queries go, never what they find.
    """
    rows, asked = _packed(data, id_col, vector_col), _packed(queries, id_col, vector_col).dropDuplicates(["id"])
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    answer = f"query_id long, rank int, `{id_col}` long, score double"
    if not chosen:
        return queries.sparkSession.createDataFrame([], answer)
    centres = _matrix(chosen)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                vectors = _matrix(part.column(1).to_pylist(), centres.shape[1])
                pivot = np.pad(centres, ((0, 0), (0, vectors.shape[1] - centres.shape[1])))
                cell = ((pivot ** 2).sum(axis=1) - 2 * vectors @ pivot.T).argmin(axis=1)
                away = np.sqrt(((vectors - pivot[cell]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell.astype(np.int32)), pa.array(away)],
                                                 ["id", "vector", "cell", "away"])

    cells = rows.mapInArrow(assign, "id long, vector binary, cell int, away double")
    near = (cells.select("cell", "away")
            .withColumn("place", F.row_number().over(Window.partitionBy("cell").orderBy("away"))).filter(F.col("place") <= k + 1)
            .groupBy("cell").agg(F.collect_list("away").alias("near")))
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius"))
    summary = sizes.join(near, "cell").collect()
    blocks = {row.cell: -(-row.size // block) for row in summary}
    floor_of = np.repeat([row.cell for row in summary], [len(row.near) for row in summary])
    floor_away = np.concatenate([row.near for row in summary])
    radius = np.array([row.radius for row in summary])
    known = np.array([row.cell for row in summary])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each query for every block of every cell that can hold one of its answers."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                vectors = _matrix(part.column(1).to_pylist())
                width = min(vectors.shape[1], centres.shape[1])
                centre = vectors[:, :width] @ centres[:, :width].T
                size = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
                least = np.sort(centre[:, floor_of] - size * floor_away, axis=1)
                # The query itself may be among the k + 1 best.
                reach = least[:, -(k + 1)] if least.shape[1] > k else np.full(len(vectors), -np.inf)
                most = centre[:, known] + size * radius
                slack = 1e-9 * (np.abs(most) + size * radius + 1)
                query, cell = np.nonzero(most + slack >= reach[:, None] - slack)
                copies = [(int(q), int(known[c]), b) for q, c in zip(query, cell) for b in range(blocks[int(known[c])])]
                of, to, number = zip(*copies) if copies else ((), (), ())
                picked = part.take(pa.array(of, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(number, pa.int32()), *picked.columns],
                                                 ["cell", "block", "id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's vectors come first (part 0), then its queries, a bounded part at a time."""
        held, ids, vectors = None, None, None
        for (cell, number, part), group in sorted_groups(batches, 3):
            if part == 0:
                held = cell, number
                ids, vectors = np.array([row[0] for row in group]), _matrix([row[1] for row in group])
            elif held == (cell, number):
                asked_vectors = _matrix([row[1] for row in group])
                width = min(asked_vectors.shape[1], vectors.shape[1])
                found = []
                for (query, _), scores in zip(group, asked_vectors[:, :width] @ vectors[:, :width].T):
                    other = ids != query
                    scores, names = scores[other], ids[other]
                    if len(scores) > k:
                        best = scores >= np.partition(scores, -k)[-k]
                        scores, names = scores[best], names[best]
                    order = np.lexsort((names, -scores))[:k]
                    found += [(query, int(names[i]), float(scores[i])) for i in order]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "id", "score"])

    number_of = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell"))
    placed = cells.select("cell", F.pmod(F.xxhash64("id"), number_of).cast("int").alias("block"), F.lit(0).alias("part"),
                          "id", "vector")
    parts = max(1, -(-asked.count() // 1024))
    sent = (asked.mapInArrow(send, "cell int, block int, id long, vector binary")
            .select("cell", "block", (F.pmod(F.xxhash64("id"), F.lit(parts)) + 1).cast("int").alias("part"), "id", "vector"))
    found = (placed.union(sent).repartition("cell", "block").sortWithinPartitions("cell", "block", "part")
             .mapInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
