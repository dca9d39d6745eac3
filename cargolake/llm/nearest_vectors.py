"""Nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks of bounded size, and every pair of blocks is one group. In a group the
vectors are rounded to 8-bit integers, and one matrix product gives the distances of all pairs with a bound on the
rounding error. Only pairs that can be among the nearest by these bounds are computed again from the original vectors.
The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table

NEIGHBOURS = 10
QUERY_BLOCK = 1_000
CANDIDATE_BLOCK = 10_000
QUERY_STEP = 100


def _usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and holds finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, sorted by id."""
    column = table.column("vector").combine_chunks()
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and the length of what rounding takes away."""
    wide = vectors.astype(np.float64)
    scale = np.abs(wide).max(axis=1, keepdims=True) / 127
    whole = np.rint(wide / scale).astype(np.int8)
    return whole, scale, np.linalg.norm(wide - whole * scale, axis=1)


def nearest_in_block(queries: pa.Table, candidates: pa.Table, neighbours: int = NEIGHBOURS) -> pa.Table:
    """The nearest candidates of each query (tables with ``id, vector``), ties to the smaller id, own id left out."""
    found: list[tuple[int, int, float]] = []
    if queries.num_rows and candidates.num_rows:
        (query_ids, left), (ids, right) = _matrix(queries), _matrix(candidates)
        (a, a_scale, a_lost), (b, b_scale, b_lost) = _rounded(left), _rounded(right)
        # Products of 8-bit integers are whole numbers that a float adds up exactly for up to 1,040 dimensions.
        kind = np.float32 if a.shape[1] <= 1040 else np.float64
        a, b = a.astype(kind), b.astype(kind)
        length = lambda x, scale: (x.astype(np.float64) ** 2).sum(axis=1) * scale[:, 0] ** 2
        squares = length(a, a_scale)[:, None] + length(b, b_scale) - 2 * (a @ b.T) * (a_scale * b_scale[:, 0])
        slack = (a_lost[:, None] + b_lost) * (1 + 1e-9) + 1e-6 * (a_scale + b_scale[:, 0])
        about = np.sqrt(np.maximum(squares, 0))
        highest, lowest = about + slack, about - slack
        highest[query_ids[:, None] == ids] = np.inf
        k = min(neighbours, len(ids)) - 1
        limits = np.partition(highest, k, axis=1)[:, k]
        for row, (query, limit) in enumerate(zip(query_ids.tolist(), limits)):
            near = np.flatnonzero((lowest[row] <= limit) & (ids != query))
            exact = np.sqrt(((right[near].astype(np.float64) - left[row].astype(np.float64)) ** 2).sum(axis=1))
            found += [(query, vec, far) for far, vec in heapq.nsmallest(neighbours, zip(exact.tolist(), ids[near].tolist()))]
    return pa.table({
        "query_id": pa.array([f[0] for f in found], pa.int64()), "vec_id": pa.array([f[1] for f in found], pa.int64()),
        "score": pa.array([f[2] for f in found], pa.float64())})


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest candidates by Euclidean distance.

    Both tables have the columns ``id`` (long) and ``vector``. Rows without an id and vectors that are NULL, zero or not
    finite take no part; vectors of different lengths never meet. Candidates with the query's own id are left out.
    """
    prepared = [t.where(F.col("id").isNotNull() & _usable(F.col("vector"))).select("id", "vector", F.size("vector").alias("width")) for t in (queries, candidates)]
    n_queries, n_candidates = (max(1, t.count()) for t in prepared)
    tiles, blocks = -(-n_queries // QUERY_BLOCK), -(-n_candidates // CANDIDATE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = prepared[0].select("id", "vector", "width", part(tiles).alias("tile"), every(blocks).alias("block"))
    right = prepared[1].select("id", "vector", "width", part(blocks).alias("block"), every(tiles).alias("tile"))
    key = ["width", "tile", "block"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        lambda a, b: nearest_in_block(a, b, neighbours), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors.where(F.col("id") % QUERY_STEP == 0), vectors)
