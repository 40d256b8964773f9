"""Rank correlations against a comparison of all pairs of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.operators.rank_correlation import concordance, rank_correlations
from lectern.plans import telemetry as plans
from lectern.schemas import FACTORS, TARGET


def by_all_pairs(x, y):
    """Spearman's and Kendall's correlation, None if a column doesn't vary."""
    order_x, order_y = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
    if not order_x.any() or not order_y.any():
        return None, None
    # A mean rank is half of what the signs of all differences add up to, but for a constant.
    return np.corrcoef(order_x.sum(axis=1), order_y.sum(axis=1))[0, 1], (order_x * order_y).sum() / np.sqrt((order_x**2).sum() * (order_y**2).sum())


def test_concordance_with_ties_and_repeated_rows():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 30, 200):
        x, y, n = rng.integers(0, 9, size), rng.integers(-5, 20, size) * 0.5, rng.integers(1, 4, size)
        long_x, long_y = np.repeat(x, n), np.repeat(y, n)
        expected = (np.sign(long_x[:, None] - long_x) * np.sign(long_y[:, None] - long_y)).sum() // 2
        assert concordance(x, y, n) == expected


@pytest.mark.parametrize("ranges", [1, 2, 7, 200])
def test_small_rows(spark, ranges):
    # Made up for the test: many equal values, missing ones, an outlier and a column that doesn't vary.
    rng = np.random.default_rng(ranges)
    rows = [(float(z), float(z // 3 * rng.integers(0, 3)) if z % 7 else None, float(rng.normal()) if z % 5 else -9999.0, 1.0) for z in rng.integers(0, 40, 150)]
    table = spark.createDataFrame(rows, "z double, a double, b double, c double")
    for r in rank_correlations(table, "z", ["a", "b", "c"], ranges).collect():
        both = np.array([(row[0], row[r["ord"]]) for row in rows if row[r["ord"]] is not None])
        assert r["n"] == len(both) and (r["spearman"], r["kendall"]) == pytest.approx(by_all_pairs(*both.T))
    assert rank_correlations(table.limit(0), "z", ["a"], ranges).count() == 0


def test_telemetry(spark, sf0001):
    rows = plans.telemetry(spark, sf0001).select(TARGET, *FACTORS).toPandas()
    found = plans.energy_rank_correlations(spark, sf0001).collect()
    assert sorted(r["factor"] for r in found) == sorted(FACTORS)
    for r in found:
        both = rows[[TARGET, r["factor"]]].dropna().to_numpy()
        assert r["n"] == len(both) and (r["spearman"], r["kendall"]) == pytest.approx(by_all_pairs(*both.T))
