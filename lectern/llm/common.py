"""Pieces that several corpus operators share."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import work_dir


def ship(module: str) -> None:
    """Send the functions of ``module`` to executors with each task, which need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ship(__name__)


def kept(name: str, make: Callable[[], Any]) -> Any:
    """An object that a Python worker makes once and keeps for all tasks it runs.

    For caches that only save work: a task must get the same result with a new one.
    """
    home = sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker"))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat the work behind it nor depend on the executors that did it.
    """
    folder = work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key written as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string")) % divisor


def spread(key: str | Column) -> Column:
    """A number from 0 to 1 that depends only on the key, for reproducible samples."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def in_key_order(df: DataFrame, key: str, slots: int) -> tuple[DataFrame, str]:
    """Add a column telling which of ``slots`` ranges of the numeric ``key`` a row is in.

    Ranges hold about equally many rows and ascend; rows without a key are in the first. The bounds
    are constants of the plan, so a task that runs again puts each row in the same range.
    """
    slot = "_slot"
    found = df.agg(F.percentile_approx(key, [i / slots for i in range(1, slots)] or [0.5], 10_000)).first()[0]
    bounds = sorted(set(found or [])) if slots > 1 else []
    if not bounds:
        return df.withColumn(slot, F.lit(0)), slot
    # The number of bounds below the key, found by halving the sorted bounds.
    table = F.array(*[F.lit(b) for b in bounds])
    place, halves = F.lit(0), []
    for power in reversed(range(len(bounds).bit_length())):
        ahead = place + F.lit(1 << power)
        below = (ahead <= F.lit(len(bounds))) & (F.get(table, ahead - 1) < F.col(key))
        halves.append(f"_slot_{power}")
        df = df.withColumn(halves[-1], F.when(below, ahead).otherwise(place))
        place = F.col(halves[-1])
    return df.withColumn(slot, place).drop(*halves), slot
