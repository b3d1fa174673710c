"""Neighbours against all products in double precision."""

import numpy as np

from pitforge.llm.nearest_vectors import nearest

KIND = "vec_id long, embedding array<float>, score string"


def brute(queries, vectors, k):
    out = []
    for q, x in queries:
        near = sorted((-(np.float64(x) * np.float64(y)).sum(), v) for v, y in vectors if v != q)[:k]
        out += [(q, r + 1, v, -s) for r, (s, v) in enumerate(near)]
    return out


def test_all_neighbours_are_found(spark):
    order = np.random.default_rng(2)
    x = order.normal(size=(900, 24)).astype(np.float32) * order.lognormal(size=(900, 1)).astype(np.float32)
    x[300:500] = x[299]
    rows = [(i, [float(v) for v in y], "s") for i, y in enumerate(x)]
    odd = [(2000, None, "s"), (2020, [0.0] * 24, "s"), (2040, [float("nan")] + [9.0] * 23, "s"), (2060, [None] + [9.0] * 23, "s"),
           (2080, [float("inf")] * 24, "s"), (None, [9.0] * 24, "s"), rows[7], rows[320]]
    vectors = spark.createDataFrame(rows + odd, KIND)
    found = nearest(vectors.where("vec_id % 20 = 0"), vectors, 20).orderBy("query_id", "rank").collect()
    want = brute([(i, x[i]) for i in range(0, 900, 20)], list(enumerate(x)), 20)
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [w[:3] for w in want]
    assert np.allclose([r["score"] for r in found], [w[3] for w in want], rtol=1e-12)


def test_few_or_no_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0], "s"), (1, [1.0, 0.0], "s"), (2, [1.0], "s")], KIND)
    assert [tuple(r) for r in nearest(vectors.where("vec_id = 0"), vectors).collect()] == [(0, 1, 1, 1.0)]
    assert nearest(vectors.limit(0), vectors).count() == 0 and nearest(vectors, vectors.limit(0)).count() == 0


def test_an_id_with_many_vectors_takes_one_place(spark):
    order = np.random.default_rng(12)
    x = order.normal(size=(60, 8))
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)] + [(7, (x[0] * (3 + i / 100)).tolist(), "") for i in range(30)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = nearest(vectors.where("vec_id = 0"), vectors, 20).orderBy("rank").collect()
    best = {}
    for v, y, _ in rows[1:]:
        best[v] = max(best.get(v, -np.inf), (x[0] * y).sum())
    assert [r["vec_id"] for r in found] == sorted(best, key=lambda v: -best[v])[:20]
