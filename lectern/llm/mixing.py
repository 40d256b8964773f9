"""Copies per document that bring every source to its share of the words, by entropy balancing.

Each source gets a target number of words. Among all document rates that meet it, entropy balancing
picks those closest to one copy each: ``rate = exp(tilt * size)``, held below the largest allowed rate.
The tilt solves a convex dual problem by Newton's method. Documents of a source with equal size have
equal rates, so the sums of each Newton step run over counts per source and size, which Spark gathers
first; the sources are solved in parallel.

Rates then become whole copies. Running sums of the rates in order of size say how many copies the
documents of one size get together, so rounding errors don't add up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import ship, stored

ship(__name__)

WEIGHTS = (5.0, 2.0, 1.0)
WORDS = r"[^\x20\x09-\x0D]+"
CELL_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Target number of words per source, from rows (source, size, n): ``n`` documents of ``size`` words.

    Sources in code point order, null last, take the ``weights`` in turn and share the total size by
    them. No target exceeds ``most`` times its source's size: what is over is shared again by weight.
    Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("bound", F.col("source_size") * F.lit(most))
    # Sources fill up in order of bound / weight. The first that keeps below its bound sets the level for the rest.
    before = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / rest
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("bound"), F.struct(F.col("bound") / F.col("weight"), "level"))
    return (
        levels.withColumn("common", F.min(fits).over(everything)["level"])
        .withColumn("target", F.least("bound", F.coalesce(F.col("common") * F.col("weight"), "bound")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Tell for every row how many copies of it the mix takes.

    Returns one row per input row: ``row`` (a struct of the input columns), ``size``, ``source_size``,
    ``target`` (both of its source) and ``copies``, from 0 to ``most``. The choice depends on the data
    alone, so a second run agrees. Rows without words get the copies their source's other rows of that size get, which
    take no words. Null is a source of its own. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    sizes = stored(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "source-sizes")
    targets = source_targets(sizes, weights, float(most)).withColumnRenamed("source", "of")
    balanced = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def solve(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size", ignore_index=True)
        source["given"] = copies_by_size(source["size"].to_numpy(float), source["n"].to_numpy(float), float(source["target"].iloc[0]), float(most))
        return source

    schema = "source string, size bigint, n bigint, source_size bigint, target double, given bigint"
    shares = balanced.groupBy("source").applyInPandas(solve, schema).withColumnsRenamed({"source": "of", "size": "of_size"})
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
    # Documents of one source and size get floor(given / n) copies each and some one more. Where there are
    # many, groups of about CELL_ROWS settle it among themselves.
    found = rows.join(shares, same).withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / CELL_ROWS)))
    cell = Window.partitionBy("source", "size", "part")
    extra = (F.col("given") % F.col("n")) * F.count(F.lit(1)).over(cell) / F.col("n")
    place = F.row_number().over(cell.orderBy(F.xxhash64("id", F.lit("mix")), "id"))
    dither = F.when(F.col("n") > CELL_ROWS, F.pmod(F.xxhash64("part", "size"), F.lit(1000)) / 1000).otherwise(F.lit(0.5))
    copies = F.floor(F.col("given") / F.col("n")) + (place <= F.floor(extra + dither)).cast("int")
    return found.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def take_mix(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The input's columns, each row as often as the mix takes it."""
    taken = mix_sources(docs, word_count(F.col(text_col)), **options)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def balance(size: np.ndarray, n: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates min(most, exp(tilt * size)) whose words add up to ``target``; ``n`` documents have each size."""
    words = size * n
    if target >= most * words.sum() * (1 - 1e-12):
        return np.full(len(size), most)
    if target <= 0:
        return np.where(size > 0, 0.0, 1.0)
    scaled = size / (words.sum() / n.sum())
    ceiling = np.log(most)
    low, high = -1.0, 1.0
    rates = lambda tilt: np.exp(np.minimum(tilt * scaled, ceiling))
    while (rates(low) * words).sum() > target:
        low *= 2
    while (rates(high) * words).sum() < target:
        high *= 2
    tilt = 0.0
    for _ in range(200):
        now = rates(tilt)
        missing = target - (now * words).sum()
        if abs(missing) <= 1e-9 * target:
            break
        low, high = (tilt, high) if missing > 0 else (low, tilt)
        slope = (now * words * scaled)[tilt * scaled < ceiling].sum()
        step = tilt + missing / slope if slope > 0 else low
        tilt = step if low < step < high else (low + high) / 2
    return rates(tilt)


def copies_by_size(size: np.ndarray, n: np.ndarray, target: float, most: float) -> np.ndarray:
    """How many copies the documents of each size get together, their words adding up close to ``target``."""
    running = np.cumsum(balance(size, n, target, most) * n)
    copies = np.diff(np.floor(running + 0.5), prepend=0.0)
    copies = np.clip(copies, 0, most * n)
    missing = target - (copies * size).sum()
    for i in np.argsort(-size, kind="stable"):  # what rounding left over, by the longest documents that fit
        if size[i] <= 0:
            break
        change = np.clip(np.round(missing / size[i]), -min(copies[i], 1.0), min(most * n[i] - copies[i], 1.0))
        copies[i] += change
        missing -= change * size[i]
    return copies.astype(np.int64)
