"""Nearest vectors by largest inner product, from tiles of int8 products with proven error bounds.

Vectors lie in blocks. Each pair of a query block and a candidate block is one tile: a matrix product of the rounded
vectors gives every inner product up to a known error. Pairs that could still be among the k largest are computed
again from the original vectors in double precision, and heaps merge the tiles' lists. So no near vector is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NEIGHBOURS = 20
#: Queries and candidates of one tile.
TILE = (1024, 8192)
#: Queries, and candidates, that one task holds.
BLOCK_ROWS = 65_536
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Vectors without nulls, non-finite components or zero length, in double precision."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("vec_id"), value.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).where(finite & F.exists("v", lambda x: x != 0)))


def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 steps, step size, length of the rounding error and length of the rounded vector, each by row."""
    step = np.abs(x).max(axis=1) / 127
    step[step == 0] = 1
    near = np.rint(x / step[:, None]).astype(np.int8)
    back = near * step[:, None]
    return near, step, np.linalg.norm(x - back, axis=1), np.linalg.norm(back, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of int8 rows; float sums stay exact while they lie below 2**24."""
    out = np.zeros((len(a), len(b)))
    for s in range(0, a.shape[1], 1024):
        out += a[:, s : s + 1024].astype(np.float32) @ b[:, s : s + 1024].astype(np.float32).T
    return out


def tile(ids_q: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, near: tuple, k: int) -> pd.DataFrame:
    """The k nearest candidates of each query in one tile, found by bounds and measured on the original vectors."""
    (nq, sq, eq, _), (nx, sx, ex, lx) = rounded(q), near
    about = products(nq, nx) * sq[:, None] * sx[None]
    error = (eq[:, None] * lx + np.linalg.norm(q, axis=1)[:, None] * ex) * (1 + 1e-9) + 1e-12 * (1 + np.abs(about))
    own = ids_q[:, None] == ids[None]
    about[own] = -np.inf
    low = about - error
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(ids[order]) > 0]))
    if len(first) < len(ids):  # an id counts once, by its best vector
        low = np.maximum.reduceat(low[:, order], first, axis=1)
    bound = np.partition(low, -k, axis=1)[:, -k] if k < low.shape[1] else np.full(len(q), -np.inf)
    i, j = np.nonzero((about + error >= bound[:, None]) & ~own)
    score = np.concatenate([[0.0], *((q[i[s : s + 100_000]] * x[j[s : s + 100_000]]).sum(axis=1) for s in range(0, len(i), 100_000))])[1:]
    found = pd.DataFrame({"query_id": ids_q[i], "row": i, "vec_id": ids[j], "score": score})
    found = found.sort_values(["row", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(["row", "vec_id"])
    return found[found.groupby("row").cumcount() < k].drop(columns="row")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k largest inner products for each query.

    A query's own id is never its neighbour. Ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do pairs of different length. Of rows that repeat an id and a vector one
    counts; an id with several vectors gives the best of them. With fewer than k candidates all return.
    """
    spark, size = vectors.sparkSession, F.size("v")
    every = usable(vectors, key, vector).distinct()
    blocks = max(1, -(-every.count() // BLOCK_ROWS), int(spark.sparkContext.defaultParallelism))
    asked = usable(queries, key, vector).distinct()
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row goes to one block of its own kind, once for every block of the other kind."""
        return rows.select(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
                           size.alias("size"), "vec_id", "v")

    asked = dealt(asked, "query_block", query_blocks, "block", blocks)
    held = dealt(every, "block", blocks, "query_block", query_blocks)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(left) and len(right):
            ids_q, q, ids, x = left["vec_id"].to_numpy(), np.stack(left["v"]), right["vec_id"].to_numpy(), np.stack(right["v"])
            for t in range(0, len(x), TILE[1]):
                part = x[t : t + TILE[1]]
                near = rounded(part)
                for s in range(0, len(q), TILE[0]):
                    out.append(tile(ids_q[s : s + TILE[0]], q[s : s + TILE[0]], ids[t : t + TILE[1]], part, near, k))
        return pd.concat(out)

    pair = ["query_block", "block", "size"]
    by_tile = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInPandas(run, FOUND)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of one query follow each other, so one heap of k entries is open at a time."""
        asked_for, heap = None, {}

        def closed() -> pd.DataFrame:
            best = heapq.nsmallest(k, ((-s, v) for v, s in heap.items()))
            return pd.DataFrame({"query_id": asked_for, "rank": range(1, len(best) + 1), "vec_id": [v for _, v in best], "score": [-s for s, _ in best]})

        for batch in batches:
            done = []
            for query, rows in batch.groupby("query_id", sort=False):
                if query != asked_for:
                    if heap:
                        done.append(closed())
                    asked_for, heap = query, {}
                for v, s in zip(rows["vec_id"], rows["score"], strict=True):
                    heap[v] = max(s, heap.get(v, -np.inf))
                if len(heap) > 50 * k:
                    heap = {v: -s for s, v in heapq.nsmallest(k, ((-s, v) for v, s in heap.items()))}
            if done:
                yield pd.concat(done)
        if heap:
            yield closed()

    return by_tile.repartition("query_id").sortWithinPartitions("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every embedding whose id is divisible by 20, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
