"""Clusters against a plain version that measures every distance in every round."""

from hashlib import sha256

import numpy as np

from pitforge.llm import centroids

KIND = "vec_id long, embedding array<double>, cluster string"


def brute(rows, clusters, rounds):
    x = np.array([np.floor(256 * np.array(v)) for _, v in rows]).astype(int)
    start = sorted(range(len(rows)), key=lambda i: sha256(f"2:{rows[i][0]}".encode()).hexdigest())[:clusters]
    middle = x[start].copy()
    for n in range(rounds + 1):
        squares = ((x[:, None] - middle[None]) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        if n < rounds:
            for c in set(own):
                middle[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return [(k, int(c), int(squares[i, c])) for i, ((k, _), c) in enumerate(zip(rows, own))], middle.tolist()


def test_same_clusters_as_all_distances(spark):
    order = np.random.default_rng(3)
    spots = order.normal(size=(12, 64))
    rows = [(i, (spots[i % 12] * (i % 5 > 0) + order.normal(size=64) * 0.3).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(400)]  # ties and one crowded spot
    odd = [(3000, None), (3001, [1.0] * 63), (3002, [float("nan")] + [1.0] * 63), (3003, [None] + [1.0] * 63), (3004, [float("-inf")] * 64)]
    vectors = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], KIND)
    found, middle = centroids.cluster(vectors, 25, 4)
    want, want_middle = brute(rows, 25, 4)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()) == want
    assert middle == want_middle


def test_bounds_spare_distances():
    order = np.random.default_rng(4)
    x = (np.repeat(np.eye(8, 64), 200, axis=0) * 1000 + order.normal(size=(1600, 64)) * 20).astype(np.int64)
    middle = x[::200].copy()
    state, history, counts = (np.full(1600, -1), np.zeros(1600), np.zeros(1600), np.zeros(1600, int)), [middle], []
    for _ in range(4):
        state, count = centroids.reassign(x, state, np.array(history))
        counts.append(count)
        assert (state[0] == centroids.squared_distances(x, history[-1]).argmin(axis=1)).all()
        history.append(np.array([x[state[0] == c].sum(axis=0) // 200 for c in range(8)]))
    assert counts == [1600, 0, 0, 0]


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5] * 64, ""), (None, [0.25] * 64, ""), (1, [0.5] * 64, "")], KIND)
    found, middle = centroids.cluster(vectors, 5, 2)
    assert sorted((r["vec_id"] or 0, r["cluster"]) for r in found.collect()) == [(0, 0), (1, 1), (1, 1)] and len(middle) == 2
    found, middle = centroids.cluster(vectors.limit(0))
    assert found.count() == 0 and middle == []


def test_large_components():
    x = np.array([[2**26] * 64, [-(2**26)] * 64])
    assert centroids.squared_distances(x, x[1:]).tolist() == [[64 * 2**54], [0]]
