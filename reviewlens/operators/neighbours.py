"""Nearest vectors by cosine similarity, without comparing all pairs.

Space is cut into about as many cells as the square root of the number of vectors. A vector
is filed under its nearest cell and looks for neighbours in several cells around it. Crowded
cells are cut into blocks, so a task only ever compares one block of vectors with another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise

#: Vectors that one task compares with as many others.
BLOCK = 4096
#: The cells are learned from so many vectors for each cell at most.
SAMPLE_PER_CELL = 100
FOUND = "array<struct<distance: double, id: bigint>>"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _centres(vectors: DataFrame, rows: int, seed: int) -> np.ndarray:
    cells = max(1, int(rows ** 0.5))
    share = min(1.0, cells * SAMPLE_PER_CELL / rows)
    chosen = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 20)) < share * (1 << 20))
    if cells == 1:
        return np.array([vectors.first().vector])
    points = chosen.select(array_to_vector("vector").alias("features"))
    return np.array(KMeans(k=cells, seed=seed, initMode="random", maxIter=8).fit(points).clusterCenters())


def _compared(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """(id, found): the ``k`` nearest members in the cells that each query names, itself left out."""
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    sizes = F.broadcast(blocks(members, "m_blocks").join(blocks(queries, "q_blocks"), "cell"))  # one row per cell
    block = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("long")
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    left = queries.join(sizes, "cell").select("cell", block("q_blocks").alias("q"), every("m_blocks").alias("m"), "id", "vector")
    right = members.join(sizes, "cell").select("cell", every("q_blocks").alias("q"), block("m_blocks").alias("m"), F.col("id").alias("other"), F.col("vector").alias("other_vector"))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        own, ids = some["id"].to_numpy(), others["other"].to_numpy()
        if not len(own) or not len(ids):
            return pa.table({"id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64()), "other": pa.array([], pa.int64())})
        distance = 1 - _matrix(some["vector"]) @ _matrix(others["other_vector"]).T
        distance[own[:, None] == ids] = np.inf
        most = min(k, len(ids))
        nearest = np.argpartition(distance, most - 1, axis=1)[:, :most]
        distance = np.take_along_axis(distance, nearest, axis=1).ravel()
        real = np.isfinite(distance)
        return pa.table({"id": np.repeat(own, most)[real], "distance": distance[real], "other": ids[nearest].ravel()[real]})

    keys = ["cell", "q", "m"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "id long, distance double, other long")
    pairs = F.array_sort(F.collect_list(F.struct("distance", F.col("other").alias("id"))))
    return found.groupBy("id").agg(F.slice(pairs, 1, k).alias("found"))


def nearest_vectors(vectors: DataFrame, k: int, probes: int = 16, seed: int = 5) -> DataFrame:
    """(id, found): for each vector, about its ``k`` nearest others by cosine, nearest first.

    ``vectors`` has ``id`` (unique long) and ``vector`` (doubles, of length 1). ``found`` holds structs of
    ``distance`` (one minus the cosine) and ``id``. Each vector searches ``probes`` cells; more find more of the
    true neighbours and take longer. Those that find fewer than ``k`` search all cells, so none is left short.
    """
    vectors = materialise(vectors.select("id", "vector"))
    rows = vectors.count()
    if rows < 2:
        return vectors.select("id", F.array().cast(FOUND).alias("found"))
    centres = _centres(vectors, rows, seed)
    centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)

    @F.arrow_udf("array<int>")
    def cells(column: pa.Array) -> pa.Array:
        near = np.argsort(-(_matrix(column) @ centres.T), axis=1, kind="stable")[:, :probes].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.ravel()))

    placed = materialise(vectors.withColumn("cells", cells("vector")))
    members = placed.select("id", "vector", F.get("cells", 0).alias("cell"))
    found = materialise(_compared(placed.select("id", "vector", F.explode("cells").alias("cell")), members, k))
    enough = found.where(F.size("found") >= min(k, rows - 1))
    short = materialise(vectors.join(enough, "id", "left_anti"))
    if short.isEmpty():
        return enough
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1))).alias("cell")
    return enough.unionByName(_compared(short.select("id", "vector", everywhere), members, k))
