"""Stream restarts and model behaviour on planted signals."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pitforge.operators import models


def _bars(rows):
    return pa.table({
        "code": [r[0] for r in rows], "date": [r[1] for r in rows],
        "shares": pa.array([r[2] for r in rows], pa.int64()), "amount": [float(r[2]) for r in rows],
        "high": [1.0] * len(rows), "low": [1.0] * len(rows), "avg_price": [1.0] * len(rows),
        "trades": pa.array([1] * len(rows), pa.int64()),
        "fetched_at": pa.array([r[3] for r in rows], pa.timestamp("us"))})


def planted(spark):
    """Made-up rows whose label follows the square of one feature, less so another one, and not a third."""
    rng, rows = random.Random(11), []
    for i in range(400):
        a, b, noise = rng.uniform(-2, 2), rng.uniform(-2, 2), rng.gauss(0, 0.1)
        rows.append((i, a, b, rng.uniform(-2, 2), a ** 2 + 0.5 * b + noise))
    return spark.createDataFrame(rows, "seq long, a double, b double, z double, y double")


def test_shuffled_positions_are_a_permutation():
    for n in (1, 2, 3, 50, 1000):
        orders = [models.shuffled(np.arange(n), n, key) for key in range(4)]
        assert all(sorted(o) == list(range(n)) for o in orders)
    assert len({tuple(o) for o in orders}) == 4 and (orders[0] != np.arange(1000)).mean() > 0.98
    assert (models.shuffled(np.arange(500, 1000), 1000, 2) == orders[2][500:]).all()


def test_cv_score_fails_on_non_finite(spark):
    ok = spark.createDataFrame([(0, 1.0, 1.5), (1, 2.0, 2.0), (1, None, 9.0)], "fold int, actual double, pred double")
    assert abs(models.cv_score(ok).collect()[0]["cv_rmse"] - 0.25) < 1e-12
    bad = spark.createDataFrame([(0, 1.0, float("inf")), (1, 2.0, 2.0)], "fold int, actual double, pred double")
    assert models.cv_score(bad).collect()[0]["cv_rmse"] == 9999.0
