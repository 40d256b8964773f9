"""Pearson, covariance and three-variable correlations, each report computed in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.stats import covariance_pop, multiple_r, pair_count, partial_r, pearson, semi_partial_r


def pairs_long(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per input row and pair: (pair, x, y).

    Statistics over many pairs are computed as one small grouped aggregate over this long form
    rather than as one very wide aggregate: the per-task partial aggregate holds one row per
    pair, and the plan stays within whole-stage code generation, which a wide aggregate of a
    hundred moment buffers does not.
    """
    rows = [F.struct(F.lit(i).alias("pair"), F.col(x).alias("x"), F.col(y).alias("y")) for i, (x, y) in enumerate(pairs)]
    return df.select(F.inline(F.array(*rows)))


def pair_label(values: list, pair: Column) -> Column:
    """The label of a pair id, looked up in a literal array."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), pair + 1)


def correlations_with_target(df: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """Per factor (in the given order, ord from 1): rows used and Pearson r with ``target``.

    Each pair drops its own NULL rows. One scan computes every factor.
    """
    pairs = [(target, f) for f in factors]
    stats = pairs_long(df, pairs).groupBy("pair").agg(pair_count("x", "y").alias("n"), pearson("x", "y").alias("r"))
    return stats.select((F.col("pair") + 1).alias("ord"), pair_label(factors, F.col("pair")).alias("factor"), "n", "r")


def covariance_pairs(df: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """Per factor: rows where both values are present and the population covariance with ``target``."""
    pairs = [(target, f) for f in factors]
    stats = pairs_long(df, pairs).groupBy("pair").agg(pair_count("x", "y").alias("n"), covariance_pop("x", "y").alias("cov"))
    return stats.select(pair_label(factors, F.col("pair")).alias("factor"), "n", "cov")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and pair counts for every unordered pair of ``columns`` (col_x < col_y by name)."""
    pairs = [(x, y) for x in sorted(columns) for y in sorted(columns) if x < y]
    stats = pairs_long(df, pairs).groupBy("pair").agg(pair_count("x", "y").alias("n"), pearson("x", "y").alias("r"))
    return stats.select(
        pair_label([x for x, _ in pairs], F.col("pair")).alias("col_x"),
        pair_label([y for _, y in pairs], F.col("pair")).alias("col_y"),
        "n",
        "r",
    )


def correlations_by_group(df: DataFrame, group: str, target: str, factors: dict[str, str]) -> DataFrame:
    """Per value of ``group`` (NULL its own group): rows, and Pearson r of target with each factor.

    ``factors`` maps output column names to factor columns. Partial aggregation keeps the
    shuffle to one small row of moments per group and task.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [pearson(target, f).alias(name) for name, f in factors.items()]
    return df.groupBy(group).agg(*aggs)


def three_way_moments(df: DataFrame, z: str, x: str, y: str) -> DataFrame:
    """Over rows where z, x and y are all present: n, a = r(z,x), b = r(z,y), c = r(x,y)."""
    complete = df.filter(F.col(z).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    return complete.agg(
        F.count(F.lit(1)).alias("n"),
        pearson(z, x).alias("a"),
        pearson(z, y).alias("b"),
        pearson(x, y).alias("c"),
    )


def three_way_from_moments(moments: DataFrame, compat: bool = True, strict: bool = False) -> DataFrame:
    """Standard multiple, partial and semi-partial r from (n, a, b, c); with ``compat`` also the
    as-recorded forms. NULL when an r is NULL or a factor of a divisor is below 1e-12; with ``strict``
    also when a whole divisor or the value under a root is."""
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    cols = [F.col("n")]
    for suffix, recorded in [("", False), ("_compat", True)][: 1 + compat]:
        cols += [
            multiple_r(a, b, c, recorded, strict).alias(f"multiple_r{suffix}"),
            partial_r(a, b, c, recorded, strict).alias(f"partial_r{suffix}"),
            semi_partial_r(a, b, c, recorded).alias(f"semi_partial_r{suffix}"),
        ]
    return moments.select(*cols)


def three_way_correlations(df: DataFrame, z: str, x: str, y: str, compat: bool = True, strict: bool = False) -> DataFrame:
    """Multiple, partial and semi-partial correlation of z with x controlling for y, in one scan."""
    return three_way_from_moments(three_way_moments(df, z, x, y), compat, strict)
