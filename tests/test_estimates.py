"""Approximate, sampled and fitted queries checked against exact brute-force answers."""

import math

import numpy as np

from lectern.plans import reviews as review_plans
from lectern.plans import telemetry as plans

FACTORS = ["cpu_usage", "screen_brightness", "wifi_link_speed", "wifi_signal_strength"]


def test_approx_distinct_readers_within_bounds(spark, sf001, duck_sf001):
    got = {r.isbn: (r.n_ratings, r.approx_raters) for r in review_plans.approx_distinct_readers_per_book(spark, sf001).collect()}
    exact = duck_sf001.execute("SELECT isbn, count(*), count(DISTINCT user_id) FROM ratings GROUP BY isbn").fetchall()
    assert len(got) == len(exact)
    for isbn, n, d in exact:
        gn, gd = got[isbn]
        assert gn == n
        assert abs(gd - d) <= (2 if d < 40 else 0.05 * d)


def test_approx_top_books_guarantees(spark, sf001, duck_sf001):
    got = {r.isbn: r.est_count for r in review_plans.approx_top_books(spark, sf001).collect()}
    counts = dict(duck_sf001.execute("SELECT isbn, count(*) FROM ratings GROUP BY isbn").fetchall())
    total = sum(counts.values())
    tol = 0.001 * total
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(got) == min(20, len(counts))
    for isbn, est in got.items():
        assert counts[isbn] >= kth - tol
        assert abs(est - counts[isbn]) <= tol
    for isbn, c in counts.items():
        if c > kth + tol:
            assert isbn in got


def test_approx_energy_quantiles_rank_bounds(spark, sf001, duck_sf001):
    values = np.sort(np.array([v for (v,) in duck_sf001.execute("SELECT energy_rate FROM telemetry WHERE energy_rate IS NOT NULL").fetchall()]))
    n = len(values)
    rows = plans.approx_energy_quantiles(spark, sf001).orderBy("p").collect()
    assert [r.p for r in rows] == plans.QUANTILES
    prev = -math.inf
    for r in rows:
        rank = np.searchsorted(values, r.value, side="right")
        assert abs(rank - r.p * n) <= 0.01 * n
        assert r.value in set(values.tolist())
        assert r.value >= prev
        prev = r.value


def test_approx_median_age_rank_bounds(spark, sf001, duck_sf001):
    lists = dict(
        duck_sf001.execute(
            "SELECT b.author, list(u.age) FROM ratings r JOIN readers u ON r.user_id = u.user_id "
            "JOIN books b ON r.isbn = b.isbn WHERE u.age IS NOT NULL AND u.age <> -1 AND b.author IS NOT NULL GROUP BY b.author"
        ).fetchall()
    )
    got = review_plans.approx_median_age_per_author(spark, sf001).collect()
    assert len(got) == len(lists)
    for r in got:
        ages = sorted(lists[r.author])
        assert r.n_known == len(ages)
        lo = sum(1 for a in ages if a < r.median_age)
        hi = sum(1 for a in ages if a <= r.median_age)
        slack = max(1, 0.01 * len(ages))
        assert lo - slack <= 0.5 * len(ages) <= hi + slack


def test_sample_is_seeded_subset_of_expected_size(spark, sf001):
    a = plans.sample_telemetry(spark, sf001)
    rows = a.collect()
    n = plans.telemetry(spark, sf001).count()
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)
    assert len({r.line_no for r in rows}) == len(rows)
    assert sorted(r.line_no for r in rows) == sorted(r.line_no for r in plans.sample_telemetry(spark, sf001).collect())


def _complete(duck, cols, where="TRUE"):
    sql = f"SELECT {', '.join(cols)} FROM telemetry WHERE {where} AND " + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return np.array(duck.execute(sql).fetchall(), dtype=float)


def test_multiple_correlation_matches_lstsq(spark, sf001, duck_sf001):
    data = _complete(duck_sf001, ["energy_rate"] + FACTORS)
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    row = plans.multiple_correlation_all_factors(spark, sf001).first()
    assert row.n == len(data)
    assert math.isclose(row.r_squared, r2, rel_tol=1e-8)
    assert math.isclose(row.multiple_r, math.sqrt(r2), rel_tol=1e-8)


def test_energy_factor_regression_matches_lstsq(spark, sf001, duck_sf001):
    valid = (
        "cpu_usage BETWEEN 0 AND 1 AND distance_traveled >= 0 AND (screen_brightness BETWEEN 0 AND 255 OR screen_brightness = -1) "
        "AND battery_voltage BETWEEN 0 AND 5 AND wifi_signal_strength > -100 AND wifi_signal_strength < 0 AND battery_temperature >= 0"
    )
    data = _complete(duck_sf001, ["energy_rate"] + FACTORS, valid)
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r.coef for r in plans.energy_factor_regression(spark, sf001).collect()}
    for term, b in zip(["intercept"] + FACTORS, beta):
        assert math.isclose(got[term], b, rel_tol=1e-6, abs_tol=1e-12)


def test_partial_correlations_match_residuals(spark, sf001, duck_sf001):
    data = _complete(duck_sf001, ["energy_rate"] + FACTORS)
    got = {r.factor: r for r in plans.energy_partial_correlations(spark, sf001).collect()}
    for j, f in enumerate(FACTORS):
        others = np.column_stack([np.ones(len(data))] + [data[:, 1 + k] for k in range(4) if k != j])
        rz = data[:, 0] - others @ np.linalg.lstsq(others, data[:, 0], rcond=None)[0]
        rf = data[:, 1 + j] - others @ np.linalg.lstsq(others, data[:, 1 + j], rcond=None)[0]
        want = np.corrcoef(rz, rf)[0, 1]
        assert got[f].n == len(data)
        assert math.isclose(got[f].partial_r, want, rel_tol=1e-7)


def test_regression_on_collinear_input_is_null(spark):
    from lectern.operators import regression

    # Made-up rows for the test: the second factor is twice the first, so no unique fit exists.
    rows = [(float(i), float(i % 3), 2.0 * (i % 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "z double, a double, b double")
    assert all(r.coef is None for r in regression.least_squares(df, "z", ["a", "b"]).collect())
    assert regression.multiple_correlation(df, "z", ["a", "b"]).first().multiple_r is None


def test_approx_top_keys_guarantees_across_many_partitions(spark, sf001, duck_sf001):
    from lectern.operators.sketches import approx_top_keys

    spread = review_plans.ratings(spark, sf001).repartition(16)
    got = {r.isbn: r.est_count for r in approx_top_keys(spread, "isbn", k=20, epsilon=0.001).collect()}
    counts = dict(duck_sf001.execute("SELECT isbn, count(*) FROM ratings GROUP BY isbn").fetchall())
    tol = 0.001 * sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    for isbn, est in got.items():
        assert counts[isbn] - tol < est <= counts[isbn]
        assert counts[isbn] >= kth - tol
    assert all(isbn in got for isbn, c in counts.items() if c > kth + tol)


def test_saved_coefficients_score_new_lines(spark, sf001, duck_sf001, scratch):
    from lectern.operators.regression import score_linear

    coefs = plans.energy_factor_regression(spark, sf001, scratch + "/coef")
    lines = plans.telemetry(spark, sf001).filter("cpu_usage IS NOT NULL AND screen_brightness IS NOT NULL AND wifi_link_speed IS NOT NULL AND wifi_signal_strength IS NOT NULL").limit(50)
    got = score_linear(lines, spark.read.parquet(scratch + "/coef")).collect()
    c = {r.term: r.coef for r in coefs.collect()}
    for r in got:
        want = c["intercept"] + sum(c[f] * r[f] for f in FACTORS)
        assert math.isclose(r.prediction, want, rel_tol=1e-12, abs_tol=1e-15)
