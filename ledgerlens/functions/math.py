"""Arithmetic helpers used by the scoring model, as NULL-aware Spark columns.

``least`` and ``greatest`` skip NULLs, so every clip keeps NULL as NULL
explicitly: an absent score and a zero score mean different things.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip01(c) -> Column:
    """Clamp to [0, 1]; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), c)))


def ratio_or_zero(num, den) -> Column:
    """num / den when den is positive, else 0.0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def ratio_nonzero_or_zero(num, den) -> Column:
    """num / den when den is not zero, else 0.0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def ratio_or_null(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_signed_infinity(num, den) -> Column:
    """num / den where 0/0 is 0 and x/0 is an infinity with the sign of x."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num == 0, F.lit(0.0))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
    )


def ramp(v, lo: float, hi: float) -> Column:
    """Rising ramp: 0 at or below lo, 1 at or above hi, linear between."""
    v = _col(v)
    return (
        F.when(v >= F.lit(float(hi)), F.lit(1.0))
        .when(v <= F.lit(float(lo)), F.lit(0.0))
        .otherwise((v - F.lit(float(lo))) / F.lit(float(hi - lo)))
    )


def falling_ramp(v, ideal: float, worst: float) -> Column:
    """Falling ramp: 1 at or below ideal, 0 at or above worst, linear between."""
    v = _col(v)
    return (
        F.when(v <= F.lit(float(ideal)), F.lit(1.0))
        .when(v >= F.lit(float(worst)), F.lit(0.0))
        .otherwise((F.lit(float(worst)) - v) / F.lit(float(worst - ideal)))
    )


def score_1000(c) -> Column:
    """Scale a 0..1 score to an integer 1..1000, halves to even; NULL stays NULL."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.greatest(F.lit(1), F.least(F.lit(1000), F.bround(c * F.lit(1000.0), 0))).cast("bigint"),
    )
