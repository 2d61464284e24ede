"""Exact nearest neighbours by a block matrix join.

Queries and rows are dealt into blocks, and each pair of blocks is one piece of work. Inside it, vectors are
rounded to 8-bit integers; products of integer tiles, with a bound on the rounding error, rule out most pairs.
The survivors are computed anew in double precision and kept in one heap for each query. The best of all
blocks are merged by rank. The bounds are strict, so no neighbour is missed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tollgate.llm.common import materialise

TILE = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is not null, holds only finite numbers, and isn't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long number lists as a matrix of doubles."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, query_block: int = 2048,
            row_block: int = 8192) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` tells which rows are queries. A query is compared with
    all rows but its own. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    vec_id, and a query has fewer rows if there are fewer candidates. Rows without a vec_id or a usable vector take
    no part; vectors are only compared with others of their length. Of rows that share a vec_id, the smallest
    vector counts.
    """
    rows = materialise(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                       .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                       .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                               F.size("embedding").alias("width")))
    asked = rows.where(queries)
    blocks = [max(1, math.ceil(n / size)) for n, size in ((asked.count(), query_block), (rows.count(), row_block))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    left = asked.select("*", own[0].alias("q"), every[1].alias("r")).groupBy("width", "q", "r")
    right = rows.select(*(F.col(c).alias(c) for c in rows.columns), every[0].alias("q"), own[1].alias("r")).groupBy("width", "q", "r")

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = [] if not len(asked) or not len(rows) else best_products(
            asked["vec_id"].to_numpy(), matrix(asked["embedding"]), rows["vec_id"].to_numpy(), matrix(rows["embedding"]), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    best = left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_products(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray,
                  k: int) -> Iterator[tuple]:
    """(query id, row id, product) of the ``k`` best rows for each query."""
    heaps: list[list[tuple]] = [[] for _ in query_ids]
    exact = np.float32 if 127 * 127 * queries.shape[1] < 1 << 24 else np.float64  # holds the integer products exactly
    small_q, scale_q, off_q = _rounded(queries, exact)
    size_q = np.linalg.norm(queries, axis=1) + off_q
    for at in range(0, len(rows), TILE):
        part, ids = rows[at:at + TILE], row_ids[at:at + TILE]
        small, scale, off = _rounded(part, exact)
        size = np.linalg.norm(part, axis=1)
        for first in range(0, len(queries), TILE):
            own = slice(first, first + TILE)
            about = (small_q[own] @ small.T).astype(np.float64) * scale_q[own, None] * scale
            error = (off_q[own, None] * size + size_q[own, None] * off) * (1 + 1e-9) + 1e-12 * size_q[own, None] * size
            about[query_ids[own, None] == ids] = -np.inf
            least = about - error
            if len(ids) > k:
                floor = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
            else:
                floor = np.full(len(least), -np.inf)
            held = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[own]])
            left, right = np.nonzero((about + error >= np.maximum(floor, held)[:, None]) & (about > -np.inf))
            for begin in range(0, len(left), 1 << 16):
                i, j = left[begin:begin + (1 << 16)], right[begin:begin + (1 << 16)]
                for q, score, row in zip(i, (queries[own][i] * part[j]).sum(axis=1), ids[j]):
                    heap, entry = heaps[first + q], (float(score), -int(row))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
    for query, heap in zip(query_ids, heaps):
        for score, row in heap:
            yield int(query), -row, score


def _rounded(vectors: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each vector, and how far rounding moved it."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None])
    return small.astype(kind), scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)
