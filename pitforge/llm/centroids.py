"""Centroid clustering of vectors, exact in whole numbers, with bounds that spare most distance computations.

Every vector keeps how far it was from its centroid and from the nearest other one when this was last measured, and in
which round. All centroids of all rounds are kept. So the bounds of a vector loosen by how far the centroids moved in
total since its own last measurement, which is never more than the sum of the single moves. A vector whose bounds still
tell its centroid is not measured again; all others are, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitforge.session import stored

DIMENSIONS = 64
#: A component x becomes the whole number floor(SCALE * x).
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
#: Vectors that a task measures at once.
BLOCK_ROWS = 8192
#: Largest component for which squared distances of 64 components fit into 64 bits.
LARGEST = 2**27
#: Widens every bound by more than its rounding error.
SLACK = 1e-9
STATE = "vec_id long, v array<long>, cluster int, moved_from int, near double, other double, measured int"


def whole_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and v, the scaled whole numbers, of vectors with DIMENSIONS components, none null or non-finite."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.size(vector) == DIMENSIONS).where(finite)
    too_large = F.exists(value, lambda x: F.abs(x) >= LARGEST / SCALE)
    scaled = F.transform(value, lambda x: F.floor(x * SCALE))
    return kept.select(F.col(key).cast("long").alias("vec_id"), F.when(
        too_large, F.raise_error(F.lit(f"components must lie below {LARGEST // SCALE}"))).otherwise(scaled).alias("v"))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every centroid."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if largest < 2**22 else np.int64  # such sums are exact in doubles
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def moves(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By round and centroid: how far it has moved since then, and the furthest that any other one has."""
    own = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(axis=2)) * (1 + SLACK)
    if own.shape[1] == 1:
        return own, np.zeros_like(own)
    ranked = np.sort(own, axis=1)
    return own, np.where(own == ranked[:, -1:], ranked[:, -2:-1], ranked[:, -1:])


def reassign(x: np.ndarray, state: tuple[np.ndarray, ...], history: np.ndarray) -> tuple[tuple[np.ndarray, ...], int]:
    """New cluster, bounds and round of measurement of every vector, and how many had to be measured against all."""
    cluster, near, other, measured = (s.copy() for s in state)
    own, others = moves(history)
    known = cluster >= 0
    at = (measured[known], cluster[known])
    sure = np.zeros(len(x), bool)
    sure[known] = near[known] + own[at] < other[known] - others[at]
    open_ = np.flatnonzero(~sure)
    if len(open_):
        squares = squared_distances(x[open_], history[-1])
        rows = np.arange(len(open_))
        cluster[open_] = best = squares.argmin(axis=1)  # the smaller number wins a tie
        near[open_] = np.sqrt(squares[rows, best].astype(np.float64)) * (1 + SLACK)
        squares[rows, best] = np.iinfo(np.int64).max
        other[open_] = np.sqrt(squares.min(axis=1).astype(np.float64)) * (1 - SLACK)
        measured[open_] = len(history) - 1
    return (cluster, near, other, measured), len(open_)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), DIMENSIONS)


def assign(state: DataFrame, history: list[list[list[int]]]) -> DataFrame:
    """One round of assignments to the last centroids of ``history``."""
    past = np.array(history, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for s in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(s, BLOCK_ROWS)
                before = tuple(batch.column(n).to_numpy(zero_copy_only=False) for n in ("cluster", "near", "other", "measured"))
                (cluster, near, other, measured), _ = reassign(matrix(batch.column("v")), before, past)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("v"), pa.array(cluster, pa.int32()), pa.array(before[0], pa.int32()),
                     pa.array(near), pa.array(other), pa.array(measured, pa.int32())],
                    names=["vec_id", "v", "cluster", "moved_from", "near", "other", "measured"])

    return state.mapInArrow(run, STATE)


def changes(state: DataFrame) -> list:
    """By cluster: how many vectors it gained, and by how much the sums of its components changed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows, np.int64), matrix(batch.column("v"))])
            for name, sign in (("cluster", 1), ("moved_from", -1)):
                cluster = batch.column(name).to_numpy(zero_copy_only=False)
                for c in np.unique(cluster[cluster >= 0]):
                    total[int(c)] = total.get(int(c), 0) + sign * x[cluster == c].sum(axis=0)
        flat = [(c, n, int(v)) for c, sums in total.items() for n, v in enumerate(sums)]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in flat], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64()))],
                                         names=["cluster", "place", "change"])

    moved = state.where("cluster != moved_from").select("v", "cluster", "moved_from")
    by_task = moved.mapInArrow(run, "cluster int, place int, change long")
    return by_task.groupBy("cluster", "place").agg(F.sum("change").alias("change")).collect()


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Vectors whose ids come first by the hash of seed and id; vectors without an id are never among them."""
    named = vectors.where("vec_id is not null").withColumn("h", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    return [list(r["v"]) for r in named.orderBy("h", "v").limit(clusters).collect()]


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2, key: str = "vec_id",
            vector: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """vec_id, v, cluster and distance (squared) of every usable vector, and the final centroids.

    Each round assigns all vectors to their nearest centroid, the smaller number in a tie, and moves every centroid that
    has vectors to the floor of their mean. Then they are assigned once more. Vectors that are null, of another length
    or hold a null or non-finite component take no part. Repeated rows count each time. With fewer vectors than
    clusters each starts one; without any the result is empty. Components of LARGEST / SCALE or more end the job with
    an error, as their squared distances would not fit.

    A round stores its state in the shared checkpoint folder, so a lost executor repeats one round at most.
    """
    usable = whole_vectors(vectors, key, vector)
    start = F.lit(0.0)
    state = usable.select("vec_id", "v", F.lit(-1).alias("cluster"), F.lit(-1).alias("moved_from"), start.alias("near"),
                          start.alias("other"), F.lit(0).alias("measured"))
    history = [first_centroids(usable, clusters, seed)]
    if not history[0]:
        return state.select("vec_id", "v", "cluster", F.lit(0).cast("long").alias("distance")).limit(0), []
    sums = np.zeros((len(history[0]), DIMENSIONS + 1), object)
    for _ in range(rounds):
        state = stored(assign(state, history))
        for r in changes(state):
            sums[r["cluster"], r["place"]] += r["change"]
        history.append([[int(v) // int(s[0]) for v in s[1:]] if s[0] else old for s, old in zip(sums, history[-1], strict=True)])
    state, last = assign(state, history), np.array(history[-1], np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = matrix(batch.column("v")) - last[batch.column("cluster").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("vec_id", "v", "cluster")), pa.array((apart * apart).sum(axis=1))],
                                             names=["vec_id", "v", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id long, v array<long>, cluster int, distance long"), history[-1]


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the sums of distances and its centroid's digest."""
    found, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = stored(found.drop("v"))
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row per cluster
    names = [(r["cluster"], r["cluster_inertia"], sum(t["cluster_inertia"] for t in totals), ",".join(map(str, centroids[r["cluster"]])))
             for r in totals]
    about = spark.createDataFrame(names, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
