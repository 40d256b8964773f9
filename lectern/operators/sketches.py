"""Approximate counts that avoid an exact count over every key."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship their code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_per_key(df: DataFrame, key: str, value: str, precision: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog distinct estimate of ``value`` per ``key``.

    A sketch starts as a short list and grows to at most about 2^``precision`` half-bytes, so rare keys stay
    small and a hot key is bounded. At precision 14 the estimate is typically within 1%; small sets
    are counted almost exactly.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)).alias("approx_distinct")
    )


def _frequent_in_partition(key: str, k: int, epsilon: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.Series] = []
        rows = 0
        for batch in batches:
            parts.append(batch[key].value_counts(dropna=False))
            rows += len(batch)
            if len(parts) >= 32:  # fold the buffered counts; memory stays at the distinct keys seen
                parts = [pd.concat(parts).groupby(level=0, dropna=False).sum()]
        if rows == 0:
            return
        counts = pd.concat(parts).groupby(level=0, dropna=False).sum()
        kept = counts[(counts >= epsilon * rows) | (counts.rank(method="first", ascending=False) <= k)]
        yield pd.DataFrame({key: kept.index.astype(object), "partial": kept.to_numpy().astype("int64")})

    return run


def approx_top_keys(df: DataFrame, key: str, k: int = 20, epsilon: float = 0.001) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with counts that undercount by less than epsilon * N.

    Each task counts its own rows and forwards the keys holding at least ``epsilon`` of them and its
    ``k`` most frequent ones, so that ``k`` keys are found however evenly they are spread; everything dropped adds up to less than ``epsilon * N`` per key over all tasks. Only
    frequent keys are shuffled, so there is no exact count of every key. Guarantees: each
    est_count lies in (exact - epsilon*N, exact]; every returned key's exact count is at least
    the k-th largest exact count minus epsilon*N; every key above that count plus epsilon*N is
    returned.
    """
    schema = f"{key} string, partial bigint"
    partial = df.select(key).mapInPandas(_frequent_in_partition(key, k, epsilon), schema)
    return (
        partial.groupBy(key)
        .agg(F.sum("partial").cast("bigint").alias("est_count"))
        .orderBy(F.desc("est_count"), F.asc(key))
        .limit(k)
    )
