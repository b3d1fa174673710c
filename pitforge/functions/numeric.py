"""Numeric expressions: exact half-even rounding, IEEE-style division, clipping.

Features are defined with half-to-even rounding of the decimal value (``2.675`` rounds to
``2.68`` at two places, ``0.0125`` to ``0.012`` at three). Binary doubles cannot express
those ties, so rounding goes through a decimal built from the double's shortest text, and
ratios and means of money are computed in decimals before they are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _null_double() -> Column:
    return F.lit(None).cast("double")
_INF, _NINF = float("inf"), float("-inf")

# Working decimal for exact ratios: 16 integer digits, 8 decimals.
EXACT = "decimal(24,8)"
# Decimal for exact sums and means: amounts below AMOUNT_LIMIT, and sums of ten billion of them.
AMOUNT, AMOUNT_LIMIT = "decimal(28,8)", 1e19
# Decimal used for the final rounding step: 23 integer digits, 15 decimals.
ROUNDING = "decimal(38,15)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL (Spark sorts NaN above every number, so it must not leak)."""
    return F.nanvl(_col(c).cast("double"), _null_double())


def is_infinite(c) -> Column:
    x = _col(c).cast("double")
    return (x == F.lit(_INF)) | (x == F.lit(_NINF))


def half_even(c, digits: int) -> Column:
    """Round half to even at ``digits`` places; infinities pass, NULL and NaN give NULL.

    Finite values round exactly through a decimal; infinities (which have no decimal)
    take the ``rint`` path, which leaves them unchanged.
    """
    x = _col(c).cast("double")
    scale = float(10 ** digits)
    exact_round = F.bround(x.try_cast(ROUNDING), digits).cast("double")
    return nan_to_null(F.coalesce(exact_round, F.rint(x * F.lit(scale)) / F.lit(scale)))


def exact(c) -> Column:
    """The decimal value of a double (from its shortest text), for exact sums and ratios."""
    return _col(c).cast("double").try_cast(EXACT)


def exact_diff(a, b) -> Column:
    """``a - b`` computed in decimals when both are finite, else in doubles (so an
    infinite operand keeps its infinite result)."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.coalesce((exact(a) - exact(b)).cast("double"), a - b)


def exact_amount(c) -> Column:
    """The decimal value of an amount, for exact sums and means."""
    return _col(c).cast("double").try_cast(AMOUNT)


def exact_mean(c) -> Column:
    """Aggregate: mean computed in decimals, returned as double (NULLs skipped, infinities too unless nothing else is
    there). With an amount of AMOUNT_LIMIT or more it is the plain double mean."""
    x = _col(c).cast("double")
    finite = F.when(F.abs(x) < F.lit(_INF), x)
    exact_one = F.when(F.max(F.abs(finite)) >= AMOUNT_LIMIT, F.avg(finite)).otherwise(F.avg(exact_amount(x)).cast("double"))
    return F.coalesce(exact_one, F.avg(x))


def div(a, b, exact_ties: bool = True) -> Column:
    """Division with IEEE results instead of ANSI errors: ``x/0`` is signed infinity,
    ``0/0`` (and NaN results such as inf/inf) is NULL.

    With ``exact_ties`` (for results that are rounded next) finite operands divide in
    decimals, so a ratio that is a rounding tie stays one; infinite operands fall back to
    double division. Without it the quotient is the plain double quotient, which is what
    an unrounded result should carry."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    if exact_ties:
        eb = exact(b)
        quotient = F.coalesce(F.when(eb != 0, exact(a) / eb).cast("double"), a / b)
    else:
        quotient = a / b
    signed_inf = F.signum(a) * F.lit(_INF)
    return nan_to_null(F.when(b == 0, signed_inf).otherwise(quotient))


def cap(c, limit: float = 10.0) -> Column:
    """Clip to ``[-limit, limit]``, infinities included; NULL stays NULL.

    ``least``/``greatest`` are not used because they skip NULL arguments.
    """
    x = _col(c)
    return (F.when(x > limit, F.lit(float(limit)))
            .when(x < -limit, F.lit(-float(limit)))
            .otherwise(x))
