"""Bootstrap intervals of correlations against plain resampling and the known spread for normal data."""

import numpy as np
import pytest

from lectern.operators.bootstrap import correlation_intervals, poisson_weights
from lectern.plans import telemetry as plans
from lectern.schemas import FACTORS

SCHEMA = "id bigint, z double, a double, b double, c double"


def test_weights_are_poisson_distributed():
    weights = poisson_weights(np.arange(5_000), 100)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.02)
    assert (weights == 0).mean() == pytest.approx(np.exp(-1), abs=0.005)
    assert abs(np.corrcoef(weights[:, :20].T) - np.eye(20)).max() < 0.08


def test_intervals_equal_plain_resampling(spark):
    # Made up for the test: normal values far from zero, every ninth missing, and a column that doesn't vary.
    rng = np.random.default_rng(5)
    z = rng.normal(size=2_000)
    a, b = 0.6 * z + 0.8 * rng.normal(size=2_000), rng.normal(size=2_000)
    rows = [(i, 1e6 + z[i], float(a[i]) if i % 9 else None, float(b[i]) if i % 7 else float("nan"), 4.0) for i in range(2_000)]
    table = spark.createDataFrame([tuple(map(lambda v: v if v is None or isinstance(v, int) else float(v), r)) for r in rows], SCHEMA)
    found = {r["factor"]: r for r in correlation_intervals(table, "id", "z", ["a", "b", "c"]).collect()}
    for name, other, step in (("a", a, 9), ("b", b, 7)):
        used = np.arange(2_000) % step > 0
        x, y = z[used], other[used]
        picks = [rng.integers(0, len(x), len(x)) for _ in range(2_000)]
        expected = np.quantile([np.corrcoef(x[p], y[p])[0, 1] for p in picks], [0.025, 0.975])
        assert found[name]["n"] == used.sum() and found[name]["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
        assert [found[name]["low"], found[name]["high"]] == pytest.approx(expected, abs=0.012)
    assert found["c"]["n"] == 2_000 and found["c"]["r"] is found["c"]["low"] is found["c"]["high"] is None
    again = {r["factor"]: r for r in correlation_intervals(table.repartition(3), "id", "z", ["a"]).collect()}
    assert again["a"]["low"] == pytest.approx(found["a"]["low"]) and again["a"]["high"] == pytest.approx(found["a"]["high"])
    empty = correlation_intervals(table.limit(0), "id", "z", ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", 0, None, None, None)]


def test_telemetry_correlations_lie_in_their_intervals(spark, sf0001):
    found = plans.energy_correlation_intervals(spark, sf0001).collect()
    assert sorted(r["factor"] for r in found) == sorted(FACTORS)
    assert all(r["low"] <= r["r"] <= r["high"] for r in found)
