"""How document filters interact: what each one removes in every order, and its fair share of the removals.

A document fails some of the filters. Counting documents by the set of filters that they fail tells for
every coalition of filters how many documents it removes together. What a step of an order removes is
the difference between two coalitions, so no order is ever applied to the documents themselves.

A filter's share is its Shapley value. It is the solution of a least-squares problem: explain each
coalition's removals as the sum of its members' shares, weighted by the Shapley kernel, with all shares
adding up to what all filters remove. The normal equations are solved in rationals, so shares are exact.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import ship

ship(__name__)

COUNTS = ("kept", "removed", "redundant", "unique_fails")


def repeats_earlier(rows: DataFrame, id_col: str, content_col: str, name: str) -> DataFrame:
    """Add the boolean column ``name``: whether a row with a smaller identifier has the same content.

    Rows without an identifier have no earlier row and are none. Null contents are equal to each other.
    """
    first = rows.groupBy(F.col(content_col).alias("_content")).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    joined = rows.join(first, F.col(content_col).eqNullSafe(F.col("_content")), "left")
    return joined.withColumn(name, F.coalesce(F.col(id_col) > F.col("_first"), F.lit(False))).drop("_content", "_first", "_rows")


def count_failures(rows: DataFrame, part: Column, failures: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """Rows by ``part`` and by the set of filters that they fail, as (part, failed, n, and a count per loss).

    ``failures`` says by the filter's letter whether a row fails it, ``losses`` which rows would be missed.
    Bit i of ``failed`` stands for the i-th filter. Null conditions count as false.
    """
    failed = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(failures.values())), F.lit(0))
    lost = [F.count(F.when(mark, 1)).alias(name) for name, mark in losses.items()]
    return rows.groupBy(part.alias("part"), failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"), *lost)


def removals(failed: np.ndarray, count: np.ndarray, filters: int) -> list[int]:
    """How many rows each coalition of filters removes together, by the coalition's bits."""
    return [int(count[(failed & coalition) != 0].sum()) for coalition in range(1 << filters)]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's share of what all remove, from the removals of every coalition."""
    everyone = len(removed) - 1
    filters = everyone.bit_length()
    # Normal equations of the weighted squares, bordered by the condition that shares add up to the whole.
    rows = [[Fraction(0)] * (filters + 2) for _ in range(filters)] + [[Fraction(1)] * filters + [Fraction(0), Fraction(removed[everyone])]]
    for row in rows[:-1]:
        row[filters] = Fraction(1)
    for coalition in range(1, everyone):
        members = [i for i in range(filters) if coalition >> i & 1]
        weight = Fraction(filters - 1, math.comb(filters, len(members)) * len(members) * (filters - len(members)))
        for i in members:
            rows[i][-1] += weight * removed[coalition]
            for j in members:
                rows[i][j] += weight
    return solve(rows)[:filters]


def solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solution of the linear equations whose right-hand side is each row's last number."""
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        rows = [row if r == i or not row[i] else [x - row[i] * y for x, y in zip(row, rows[i])] for r, row in enumerate(rows)]
    return [row[-1] for row in rows]


def audit_orders(counts: DataFrame, filters: str, losses: list[str]) -> DataFrame:
    """What each step of every order of the ``filters`` does, from :func:`count_failures`.

    Returns a row per part, ``filter_order`` and ``step`` (from 1), with documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, but removed earlier), ``unique_fails`` (failing only its filter), a count of
    removed rows per loss, and ``shapley``: what the filter removes, summed over all orders. A part of no rows has no result.
    """
    orders = ["".join(order) for order in itertools.permutations(filters)]
    names = [*COUNTS, *losses, "shapley"]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        failed = part["failed"].to_numpy()
        together = removals(failed, part["n"].to_numpy(), len(filters))
        lost = [removals(failed, part[name].to_numpy(), len(filters)) for name in losses]
        shares = [int(share * len(orders)) for share in shapley_values(together)]
        everyone, rows = len(together) - 1, []
        for order in orders:
            before = 0
            for step, letter in enumerate(order, 1):
                own = 1 << filters.index(letter)
                after = before | own
                removed = together[after] - together[before]
                counted = [int(part["n"].sum()) - together[after], removed, together[own] - removed, together[everyone] - together[everyone ^ own]]
                rows.append([order, step, *counted, *(loss[after] - loss[before] for loss in lost), shares[filters.index(letter)]])
                before = after
        found = pd.DataFrame(rows, columns=["filter_order", "step", *names])
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {', '.join(f'{name} bigint' for name in names)}")
