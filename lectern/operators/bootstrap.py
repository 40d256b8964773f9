"""Intervals for correlations by the bootstrap: how far they would move if other rows had been recorded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.stats import pair_count, pearson

#: How often a row counts in a replicate is Poisson distributed with mean 1; chances of at most 0, 1, 2, ... times.
UP_TO = np.exp(-1) * np.cumsum(1 / np.cumprod([1.0, *range(1, 12)]))
#: Weights are drawn for so many rows at once.
TOGETHER = 2_000
SUMS = ["w", "z", "x", "zz", "xx", "zx"]


def poisson_weights(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """How often each row counts in each replicate, by the row's seed alone."""
    step, mix = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
    x = seeds.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * step
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * mix
    return np.searchsorted(UP_TO, (x >> np.uint64(11)) * 2.0**-53).astype(float)


def correlation_intervals(df: DataFrame, key: str, target: str, factors: list[str], level: float = 0.95, replicates: int = 500) -> DataFrame:
    """Pearson correlation of each factor with ``target``, and the interval that holds ``level`` of its replicates.

    A replicate counts every row a random number of times, as if rows had been drawn with replacement. The number depends on
    the row's ``key`` alone, so neither partitions nor a repeated task change it; rows with equal keys count equally often.
    All replicates of all factors come from one scan, which leaves a few sums per task, after one scan for the correlations.

    Columns: factor, n (rows with both values), r, low, high. Rows that lack a value, or hold NaN, don't count for its factor.
    A factor that doesn't vary has null for r and the interval.
    """
    df = df.select(F.xxhash64(key).alias("seed"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in (target, *factors)])
    plain = [F.struct(F.lit(f).alias("factor"), pair_count(target, f).alias("n"), pearson(target, f).alias("r")) for f in factors]
    found = df.agg(F.array(*plain).alias("found"), *[F.avg(c).alias(c) for c in (target, *factors)]).first()
    # Values are taken relative to their means, which keeps the sums exact enough and changes no correlation.
    means = np.array([found[c] or 0.0 for c in (target, *factors)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((replicates, len(factors) * len(SUMS)))
        for batch in batches:
            seeds = batch.column(0).to_numpy(zero_copy_only=False)
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]]) - means
            for at in range(0, len(seeds), TOGETHER):
                z, *others = values[at : at + TOGETHER].T
                terms = np.column_stack([t for x in others for t in (np.ones(len(z)), z, x, z * z, x * x, z * x)])
                missing = np.repeat(np.isnan(np.array([z + x for x in others])), len(SUMS), axis=0).T
                total += poisson_weights(seeds[at : at + TOGETHER], replicates).T @ np.where(missing, 0.0, terms)
        rows = total.reshape(-1, len(SUMS))
        places = np.tile(np.arange(len(factors)), replicates), np.repeat(np.arange(replicates), len(factors))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*places, *rows.T)], names=["place", "replicate", *SUMS])

    sums = df.mapInArrow(add_up, f"place bigint, replicate bigint, {', '.join(f'{s} double' for s in SUMS)}")
    w, z, x, zz, xx, zx = (F.sum(s) for s in SUMS)
    r = F.try_divide(w * zx - z * x, F.sqrt(F.greatest(w * zz - z * z, F.lit(0.0))) * F.sqrt(F.greatest(w * xx - x * x, F.lit(0.0))))
    tail = (1 - level) / 2
    bounds = sums.groupBy("place", "replicate").agg(r.alias("r")).groupBy("place").agg(F.percentile("r", F.array(F.lit(tail), F.lit(1 - tail))).alias("bounds"))
    plain_rows = [(i, f["factor"], f["n"], f["r"]) for i, f in enumerate(found["found"])]
    plain_table = df.sparkSession.createDataFrame(plain_rows, "place bigint, factor string, n bigint, r double")
    varies = F.col("r").isNotNull()
    low, high = (F.when(varies, F.col("bounds")[i]).alias(name) for i, name in enumerate(("low", "high")))
    return plain_table.join(bounds, "place", "left").select("factor", "n", "r", low, high)
