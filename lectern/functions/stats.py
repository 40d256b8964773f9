"""Population statistics as aggregate column expressions.

All of them are single-pass, mergeable aggregates, so Spark computes them with a partial
aggregate per task and one tiny final merge: a whole report of correlations is one scan.
Undefined statistics (no rows, one row, zero spread) are NULL rather than NaN or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors below this are treated as zero (collinear inputs).
TINY = 1e-12


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pearson(x, y) -> Column:
    """Population Pearson correlation of ``x`` and ``y`` over rows where both are non-NULL.

    Written with the ``regr_*`` aggregates, which drop a row when either value is NULL and keep
    numerically stable running moments. NULL unless both columns vary. Merged moments of a constant
    column can differ slightly from 0, so its smallest and largest value tell whether it varies.
    """
    x, y = _c(x), _c(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x)))
    return F.when(_varies(x, y) & _varies(y, x), r)


def _varies(x: Column, other: Column) -> Column:
    """Whether ``x`` has different values over rows where ``other`` is non-NULL too."""
    paired = F.when(other.isNotNull(), x)
    return F.min(paired) < F.max(paired)


def pair_count(x, y) -> Column:
    """Number of rows where both ``x`` and ``y`` are non-NULL."""
    return F.regr_count(_c(y), _c(x))


def covariance_pop(x, y) -> Column:
    """Population covariance (divides by n) over rows where both are non-NULL; NULL when n is 0."""
    return F.covar_pop(_c(x), _c(y))


def stddev_pop(x) -> Column:
    """Population standard deviation (divides by n); NULL when there are no values."""
    return F.stddev_pop(_c(x))


def guarded(value: Column) -> Column:
    """``value`` when it is at least ``TINY``, else NULL."""
    return F.when(value >= F.lit(TINY), value)


def multiple_r(a: Column, b: Column, c: Column, compat: bool = False, strict: bool = False) -> Column:
    """Multiple correlation of z with x and y together, from a = r(z,x), b = r(z,y), c = r(x,y).

    The standard formula divides by ``1 - c^2``. ``compat=True`` reproduces the recorded
    results, which divide by ``1 - c`` and can exceed 1. Only a tiny divisor gives NULL; uncorrelated
    data give 0. ``strict=True`` gives NULL for a tiny value under the root as well.
    """
    divisor = guarded(F.lit(1.0) - c) if compat else guarded(F.lit(1.0) - c * c)
    square = (a * a + b * b - F.lit(2.0) * a * b * c) / divisor
    # greatest() skips NULLs, which must stay.
    return F.sqrt(guarded(square) if strict else F.when(square < 0, F.lit(0.0)).otherwise(square))


def partial_r(a: Column, b: Column, c: Column, compat: bool = False, strict: bool = False) -> Column:
    """Correlation of z and x with y removed from both. ``compat=True`` uses a in place of b.

    NULL if ``1 - b^2`` or ``1 - c^2`` is tiny; with ``strict=True``, if their product is.
    """
    if compat:
        b = a
    of_z, of_x = F.lit(1.0) - b * b, F.lit(1.0) - c * c
    return (a - b * c) / F.sqrt(guarded(of_z * of_x) if strict else guarded(of_z) * guarded(of_x))


def semi_partial_r(a: Column, b: Column, c: Column, compat: bool = False) -> Column:
    """Correlation of z and x with y removed from x only. ``compat=True`` uses a in place of b."""
    if compat:
        b = a
    return (a - b * c) / F.sqrt(guarded(F.lit(1.0) - c * c))
