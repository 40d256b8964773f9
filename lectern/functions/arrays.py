"""Array helpers over nested review lists and student records, all JVM-side higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(total: Column, count: Column) -> Column:
    """Exact integer floor of ``total / count`` for ``count > 0``; NULL when ``count`` is 0."""
    count = F.nullif(count.cast("bigint"), F.lit(0).cast("bigint"))
    total = total.cast("bigint")
    exact = (total - F.pmod(total, count)).cast("decimal(38,0)") / count.cast("decimal(38,0)")
    return exact.cast("bigint")


def array_drop_unknown(ages) -> Column:
    """Drop unknown ages (NULL and the legacy -1) from an array of ages, keeping order and repeats."""
    return F.filter(_c(ages), lambda v: v.isNotNull() & (v != F.lit(-1)))


def array_pluck(structs, field: str) -> Column:
    """One field of each element of an array of structs, in order (e.g. the ages of the reviews)."""
    return F.transform(_c(structs), lambda s: s[field])


def array_int_sum(values) -> Column:
    """Sum of the non-NULL elements of an integer array, as bigint."""
    return F.aggregate(
        _c(values), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v.cast("bigint"), F.lit(0).cast("bigint"))
    )


def array_int_mean(values) -> Column:
    """Truncated (floor) mean of the non-NULL elements of an integer array; NULL when none."""
    present = F.filter(_c(values), lambda v: v.isNotNull())
    return floor_div(array_int_sum(present), F.size(present))


def array_to_text(values, sep: str = ", ") -> Column:
    """Join an array of strings in order with ``sep``; an empty array gives '' and NULL stays NULL."""
    return F.array_join(_c(values), sep)
