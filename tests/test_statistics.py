"""Column statistics, transforms, selection rules and the promotion margin."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from pitforge.functions.stats import t_two_sided_p
from pitforge.operators import models, preparation, reports


def test_skewness_is_bias_adjusted(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (7.0, 5.0)], "a double, b double")
    got = {r["column"]: r for r in preparation.skewness(df, ["a", "b"]).collect()}
    assert round(got["a"]["skewness"], 4) == 1.5454 and got["a"]["skewed"]
    assert got["b"]["skewness"] == 0.0 and not got["b"]["skewed"]


def test_skewness_needs_three_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (float("inf"),)], "a double")
    row = preparation.skewness(df, ["a"]).collect()[0]
    assert row["n"] == 2 and row["skewness"] is None and not row["skewed"]


def test_binary_columns(spark):
    df = spark.createDataFrame([(0, 1.0, None), (1, 2.0, None), (None, 0.0, None)], "a int, b double, c double")
    got = {r["feature"]: r["is_binary"] for r in preparation.binary_columns(df, ["a", "b", "c"]).collect()}
    assert got == {"a": True, "b": False, "c": True}


def _loglik(x, lam):
    x = np.asarray(x, dtype=float)
    pos = x >= 0
    psi = np.empty_like(x)
    psi[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    psi[~pos] = -np.log1p(-x[~pos]) if abs(2 - lam) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return -len(x) / 2 * np.log(psi.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x))), psi


def test_promotion_margin():
    assert not models.promote(1.0, 0.95)
    assert models.promote(1.0, 0.949)
    assert models.promote(None, 3.0)
    assert not models.promote(1.0, None)


def test_t_test_p_value_known_points():
    assert math.isclose(t_two_sided_p(2.0, 10.0), 0.07338803477074, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(1.0, 1.0), 0.5, rel_tol=1e-12)
    assert t_two_sided_p(0.0, 5.0) == 1.0


def test_retrain_gate(spark):
    rows = [("all_complete",)] * 455 + [("crawling",)]
    df = spark.createDataFrame(rows, "status string")
    assert models.retrain_due(df.limit(454 + 0), 435).collect()[0]["due"] is False
    assert models.retrain_due(df.filter(F.col("status") == "all_complete"), 435).collect()[0]["due"] is True


def test_pair_regression(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(3, 2, 25)
    y = 0.4 * x + rng.normal(0, 2, 25)
    odd = [(None, 1.0, 1.0), (1.0, math.inf, 1.0), (1.0, 1.0, math.nan), (99.0, 99.0, None)]
    df = spark.createDataFrame([*((float(a), float(b), 1.0) for a, b in zip(x, y, strict=True)), *odd], "x double, y double, size double")
    (row,) = reports.pair_regression(df, "x", "y", "size").collect()
    slope, intercept = np.polyfit(x, y, 1)
    r = np.corrcoef(x, y)[0, 1]
    # The p-value is the share of the t density (23 degrees of freedom) beyond the statistic on both sides.
    t = np.linspace(0, 200, 2_000_001)
    density = (1 + t * t / 23) ** -12
    p = density[t >= abs(r) * math.sqrt(23 / (1 - r * r))].sum() / density.sum()
    want = {"n": 25, "slope": slope, "intercept": intercept, "r": r, "r2": r * r, "y_at_min": intercept + slope * x.min(), "y_at_max": intercept + slope * x.max()}
    assert all(math.isclose(row[name], value, rel_tol=1e-9) for name, value in want.items())
    assert math.isclose(row["p_value"], p, rel_tol=1e-3) and row["significant"] == (p < 0.05)
    assert reports.pair_regression(df.limit(1), "x", "y", "size").count() == 0
