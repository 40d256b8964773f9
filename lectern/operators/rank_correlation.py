"""Spearman and Kendall correlations, which look at the order of values and not at their sizes.

Codes such as -9999 and huge outliers therefore count as low or high values only. Both need the order of all rows.
Each column is cut into ranges of about equally many rows, with a range of its own for every value that many rows share:

* A value's rank is the number of rows in lower ranges plus its place within its range.
* Kendall's correlation compares all pairs of rows. Pairs in different ranges of both columns are compared
  through a table of counts by range; pairs that share a range of one column, within that range. No task
  compares more rows than a range holds, and it sorts them instead of comparing each pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.correlation import pair_label
from lectern.operators.ordering import range_of
from lectern.session import work_dir
from lectern.sources.sinks import write_table


def concordance(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> int:
    """Pairs of rows ordered alike by x and y, less those ordered differently; row i stands for ``n[i]`` equal rows."""
    order = np.lexsort((y, x))
    n, ranks, same_x = n[order], np.unique(y, return_inverse=True)[1][order], np.unique(x, return_inverse=True)[1][order]
    total = 0
    # Two ranks differ first in one binary digit. Rows that agree in all digits above it are compared by that digit.
    for digit in range(int(ranks.max(initial=0)).bit_length()):
        above = ranks >> (digit + 1)
        order = np.argsort(above, kind="stable")
        high, count, group = (ranks[order] >> digit & 1).astype(bool), n[order], above[order]
        starts = np.searchsorted(group, group)
        low_before, high_before = (np.concatenate([[0], np.cumsum(np.where(which, count, 0))]) for which in (~high, high))
        here = np.arange(len(order))
        total += int((count * np.where(high, low_before[here] - low_before[starts], high_before[starts] - high_before[here])).sum())
    # Rows with equal x stand in the order of y, so their pairs were counted as ordered alike.
    by_x = np.bincount(same_x, n).astype(np.int64)
    both = np.unique(np.column_stack([same_x, ranks]), axis=0, return_inverse=True)[1].reshape(-1)
    by_both = np.bincount(both, n).astype(np.int64)
    return total - (int((by_x**2).sum()) - int((by_both**2).sum())) // 2


def _with_ranks(cells: DataFrame, value: str, ranges: str) -> DataFrame:
    """Add the mean rank of each row's value among all rows of its pair, and how many rows share the value."""
    sizes = cells.groupBy("pair", ranges, value).agg(F.sum("n").alias("ties"))
    below = Window.partitionBy("pair").orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    lower = sizes.groupBy("pair", ranges).agg(F.sum("ties").alias("rows")).select("pair", ranges, F.coalesce(F.sum("rows").over(below), F.lit(0)).alias("lower"))
    here = F.sum("ties").over(Window.partitionBy("pair", ranges).orderBy(value))
    placed = sizes.select("pair", ranges, value, "ties", here.alias("upto")).join(lower, ["pair", ranges])
    rank = F.col("lower") + F.col("upto") - (F.col("ties") - 1) / 2
    return cells.join(placed.select("pair", value, rank.alias(f"rank_{value}"), F.col("ties").alias(f"ties_{value}")), ["pair", value])


def rank_correlations(df: DataFrame, target: str, factors: list[str], ranges: int = 200) -> DataFrame:
    """Per factor (in the given order, ord from 1): rows used, Spearman's and Kendall's correlation with ``target``.

    Each pair drops its own NULL rows. Equal values share their mean rank; Kendall's correlation is tau-b, which
    leaves tied pairs out. Both are NULL unless both columns vary. ``ranges`` per column should grow with the
    square root of the rows: tasks then hold rows / ranges and 4 * ranges^2 rows at most.
    """
    chances = [i / ranges for i in range(1, ranges)]
    quantiles = df.agg(*[F.percentile_approx(c, chances, 10_000).alias(c) for c in [target, *factors]]).first()
    place = {c: range_of(F.col(c), sorted(set(quantiles[c] or []))) for c in [target, *factors]}

    def row(pair: int, factor: str) -> Column:
        return F.struct(F.lit(pair).alias("pair"), F.col(target).alias("x"), F.col(factor).alias("y"), place[target].alias("in_x"), place[factor].alias("in_y"))

    rows = df.select(F.inline(F.array(*[row(i, f) for i, f in enumerate(factors)]))).where("x is not null and y is not null")
    stored = work_dir(df.sparkSession, "rank_cells")
    write_table(rows.groupBy("pair", "x", "y", "in_x", "in_y").agg(F.count(F.lit(1)).alias("n")), stored)
    cells = df.sparkSession.read.parquet(stored)

    # Odd ranges hold one value, so their pairs are tied. Within a range of y, rows are compared by their range of x.
    number = lambda name: F.col(name).cast("double")
    compared = [
        cells.where("in_x % 2 = 0").select("pair", F.concat(F.lit("x"), "in_x").alias("part"), number("x").alias("a"), number("y").alias("b"), "n"),
        cells.where("in_y % 2 = 0").select("pair", F.concat(F.lit("y"), "in_y").alias("part"), number("in_x").alias("a"), number("y").alias("b"), "n"),
        cells.select("pair", F.lit("ranges").alias("part"), number("in_x").alias("a"), number("in_y").alias("b"), "n"),
    ]
    summed = compared[0].union(compared[1]).union(compared[2]).groupBy("pair", "part", "a", "b").agg(F.sum("n").alias("n"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = concordance(part["a"].to_numpy(), part["b"].to_numpy(), part["n"].to_numpy())
        return pd.DataFrame({"pair": [part["pair"].iloc[0]], "agreement": [float(found)]})

    agreement = summed.groupBy("pair", "part").applyInPandas(compare, "pair int, agreement double").groupBy("pair").agg(F.sum("agreement").alias("agreement"))

    ranked = _with_ranks(_with_ranks(cells, "x", "in_x"), "y", "in_y")
    of_pair = cells.groupBy("pair").agg(F.sum("n").alias("rows"))
    x, y = (F.col(f"rank_{v}") - (F.col("rows") + 1) / 2 for v in "xy")
    weight = F.col("n").cast("double")
    moments = ranked.join(F.broadcast(of_pair), "pair").groupBy("pair", "rows").agg(  # a row per factor
        F.sum(weight * x * y).alias("xy"),
        F.sum(weight * x * x).alias("xx"),
        F.sum(weight * y * y).alias("yy"),
        F.sum(weight * (F.col("rows") - F.col("ties_x"))).alias("apart_x"),
        F.sum(weight * (F.col("rows") - F.col("ties_y"))).alias("apart_y"),
    )
    return moments.join(agreement, "pair").select(
        (F.col("pair") + 1).alias("ord"),
        pair_label(factors, F.col("pair")).alias("factor"),
        F.col("rows").alias("n"),
        F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")).alias("spearman"),
        F.try_divide(2 * F.col("agreement"), F.sqrt("apart_x") * F.sqrt("apart_y")).alias("kendall"),
    )
