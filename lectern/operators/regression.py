"""Least squares, multiple correlation and partial correlations from one pass of moments.

Spark computes the count, means and population covariance matrix of the chosen columns in a
single aggregate with partial aggregation per task. The result is one row of (k+1)^2 numbers
whatever the data size, and the small linear algebra on it runs in one Arrow-batched Python
task (``mapInPandas``), so the whole query stays lazy and nothing row-level leaves the executors.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship their code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smallest eigenvalue of the factors' correlation matrix below which the fit is not unique.
COLLINEAR = 1e-10
# Residual variance, relative to the original, below which a residual series has no spread.
NO_SPREAD = 1e-12


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: n, each column's mean and whether it varies, and each pair's covariance, over complete rows."""
    complete = df.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    aggs += [(F.min(c) < F.max(c)).alias(f"v{i}") for i, c in enumerate(columns)]
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            aggs.append(F.covar_pop(columns[i], columns[j]).alias(f"s{i}_{j}"))
    return complete.agg(*aggs)


def _unpack(row, k: int) -> tuple[int, np.ndarray, np.ndarray]:
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            # Merged moments of a constant column can differ slightly from 0.
            varies = row[f"v{i}"] and row[f"v{j}"]
            cov[i, j] = cov[j, i] = row[f"s{i}_{j}"] if varies or row[f"s{i}_{j}"] is None else 0.0
    return n, mean, cov


def _invertible(cov: np.ndarray) -> bool:
    if cov.size == 0:
        return True
    if not np.all(np.isfinite(cov)):
        return False
    d = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    if np.any(d == 0):
        return False
    corr = cov / np.outer(d, d)
    return float(np.min(np.linalg.eigvalsh(corr))) >= COLLINEAR


def _fit(n: int, mean: np.ndarray, cov: np.ndarray, min_rows: int):
    """Coefficients of column 0 on the others, or None when they are not unique."""
    k = len(mean) - 1
    if n < max(min_rows, k + 1) or not _invertible(cov[1:, 1:]):
        return None
    beta = np.linalg.solve(cov[1:, 1:], cov[1:, 0])
    intercept = mean[0] - float(beta @ mean[1:])
    return intercept, beta


def least_squares(df: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on ``factors`` with an intercept, over complete rows.

    One row per term ('intercept', then the factors) with coef; all NULL when not unique.
    """
    columns = [target] + factors
    terms = ["intercept"] + factors

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                n, mean, cov = _unpack(row, len(columns))
                fit = _fit(n, mean, cov, min_rows=len(columns))
                coefs = [None] * len(terms) if fit is None else [fit[0]] + [float(b) for b in fit[1]]
                yield pd.DataFrame({"term": terms, "coef": pd.array(coefs, dtype="Float64")})

    return moments(df, columns).mapInPandas(solve, "term string, coef double")


def multiple_correlation(df: DataFrame, target: str, factors: list[str], min_rows: int = 6) -> DataFrame:
    """n, R^2 and multiple r of ``target`` on all ``factors`` together (least squares with intercept).

    NULL when fewer than ``min_rows`` complete rows, a constant target or collinear factors.
    """
    columns = [target] + factors

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                n, mean, cov = _unpack(row, len(columns))
                r2 = None
                fit = _fit(n, mean, cov, min_rows)
                if fit is not None and np.isfinite(cov[0, 0]) and cov[0, 0] > 0:
                    explained = float(cov[1:, 0] @ fit[1])
                    r2 = min(max(explained / cov[0, 0], 0.0), 1.0)
                yield pd.DataFrame(
                    {
                        "n": [n],
                        "r_squared": pd.array([r2], dtype="Float64"),
                        "multiple_r": pd.array([None if r2 is None else float(np.sqrt(r2))], dtype="Float64"),
                    }
                )

    return moments(df, columns).mapInPandas(solve, "n bigint, r_squared double, multiple_r double")


def partial_correlations(df: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """Per factor: correlation of the residuals of ``target`` and the factor after regressing both
    on the other factors, over rows where all columns are present.

    Computed from the covariance matrix: the conditional covariance of (target, factor) given
    the others is a Schur complement. NULL when the others are collinear or a residual has no spread.
    """
    columns = [target] + factors
    k = len(columns)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                n, _, cov = _unpack(row, k)
                values = []
                for f in range(1, k):
                    a = [0, f]
                    b = [i for i in range(1, k) if i != f]
                    r = None
                    if n >= 2 and np.all(np.isfinite(cov)) and _invertible(cov[np.ix_(b, b)]):
                        s_ab = cov[np.ix_(a, b)]
                        cond = cov[np.ix_(a, a)] - s_ab @ np.linalg.solve(cov[np.ix_(b, b)], s_ab.T)
                        if cond[0, 0] > NO_SPREAD * cov[0, 0] and cond[1, 1] > NO_SPREAD * cov[f, f]:
                            r = float(cond[0, 1] / np.sqrt(cond[0, 0] * cond[1, 1]))
                    values.append(r)
                yield pd.DataFrame(
                    {"factor": factors, "n": [n] * len(factors), "partial_r": pd.array(values, dtype="Float64")}
                )

    return moments(df, columns).mapInPandas(solve, "factor string, n bigint, partial_r double")


def score_linear(df: DataFrame, coefficients: DataFrame, output: str = "prediction") -> DataFrame:
    """Add ``output`` = intercept + sum of coef * factor, from a (term, coef) table.

    The table has one row per term, so the coefficients are read once and become literals of the
    scoring expression; scoring is then a narrow projection.
    """
    coefs = {r["term"]: r["coef"] for r in coefficients.collect()}
    if any(v is None for v in coefs.values()):
        return df.withColumn(output, F.lit(None).cast("double"))
    expr = F.lit(coefs.get("intercept", 0.0))
    for term, value in coefs.items():
        if term != "intercept":
            expr = expr + F.lit(value) * F.col(term)
    return df.withColumn(output, expr)
