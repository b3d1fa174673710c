"""Yeo-Johnson power transform expressions (Yeo and Johnson, Biometrika 2000).

For ``x >= 0``: ``psi = ((x + 1)^l - 1) / l`` (``ln(1 + x)`` at ``l = 0``);
for ``x < 0``:  ``psi = -((1 - x)^(2 - l) - 1) / (2 - l)`` (``-ln(1 - x)`` at ``l = 2``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPS = 1e-12


def psi(x: Column, lam) -> Column:
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    pos = F.when(F.abs(lam) < _EPS, F.log1p(x)).otherwise((F.pow(x + 1.0, lam) - 1.0) / lam)
    two = F.lit(2.0) - lam
    neg = F.when(F.abs(two) < _EPS, -F.log1p(-x)).otherwise(-(F.pow(1.0 - x, two) - 1.0) / two)
    return F.when(x >= 0, pos).when(x < 0, neg)


def psi_slope(x: Column, lam: Column) -> Column:
    """Derivative of :func:`psi` by lambda."""
    power, log = F.when(x >= 0, lam).otherwise(F.lit(2.0) - lam), F.log1p(F.abs(x))
    t = power * log
    # Near zero the closed form loses its digits; its series is exact there.
    return F.when(F.abs(t) < 1e-4, log * log * (F.lit(0.5) + t / 3.0 + t * t / 8.0)).otherwise(
        (log * F.exp(t) - F.expm1(t) / power) / power)


def inverse_psi(p: Column, lam) -> Column:
    """Inverse of :func:`psi`; NULL where the inverse is undefined
    (``1 + l psi <= 0`` for ``psi >= 0``, ``1 - (2 - l) psi <= 0`` otherwise)."""
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    two = F.lit(2.0) - lam
    base_pos = F.lit(1.0) + lam * p
    pos = (F.when(F.abs(lam) < _EPS, F.expm1(p))
           .when(base_pos > 0, F.pow(base_pos, F.lit(1.0) / lam) - 1.0))
    base_neg = F.lit(1.0) - two * p
    neg = (F.when(F.abs(two) < _EPS, -F.expm1(-p))
           .when(base_neg > 0, F.lit(1.0) - F.pow(base_neg, F.lit(1.0) / two)))
    return F.when(p >= 0, pos).when(p < 0, neg)
