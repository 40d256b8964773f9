"""Exact duplicates by sorting content.

Sampled splitters deal the texts into ranges, an external sort of each range brings equal texts next
to each other, and comparing neighbours in full finds the groups. Only DataFrame functions are used.
The splitters are made of the texts' first characters and a hash, so that long texts don't reach the driver.

A text with very many copies would fill one range. Texts that hold more than ``1 / HOT_TEXTS`` of all
rows (so fewer than ``HOT_TEXTS`` texts) are therefore dealt into ``PARTS`` ranges each; what these
parts find is merged through a table of at most ``HOT_TEXTS * PARTS`` rows without texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_TEXTS = 2_000
SPLITTER_CHARS = 32
PARTS = 32


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tell for every row which row of its group of equal texts stays.

    Returns one row per input row: ``row`` (a struct of the input columns, so that no name can
    clash), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the compared text.

    A null text counts as empty. ``normalise`` maps the text column to what is compared. ``keep`` is
    ``smallest`` or ``largest``: the identifier that stays. Rows without an identifier stay only if
    their whole group has none; of rows that repeat an identifier, one stays. An empty table gives an
    empty result.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*[F.col(c) for c in others]).alias("others"),
        F.col(id_col).alias("id"),
        (normalise(body) if normalise else body).alias("body"),
        (F.col(text_col) if normalise else F.col(text_col).isNull()).alias("original"),
    ).withColumns({"hash": F.xxhash64("body"), "start": F.substring("body", 1, SPLITTER_CHARS)})

    hot = _hot_hashes(rows)
    part = F.when(F.col("hash").isin(hot) & F.col("id").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(PARTS))).otherwise(F.lit(0)) if hot else None
    splitters = ["start", "hash", "part"] if hot else ["start", "hash"]
    rows = rows.withColumn("part", part) if hot else rows
    best = F.max("id") if keep == "largest" else F.min("id")
    first = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()

    equal = Window.partitionBy(*splitters, "body")
    # The range partitioning already holds equal keys together, so the window adds only the sort.
    marked = rows.repartitionByRange(*splitters).select(
        "*",
        best.over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("group_size"),
        F.row_number().over(equal.orderBy(first, F.xxhash64("others"))).alias("place"),
    )
    if hot:
        marked = _merge_parts(marked, rows.where(F.col("hash").isin(hot)), best)
    text = F.col("original") if normalise else F.when(~F.col("original"), F.col("body"))
    columns = [text.alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns]
    return marked.select(
        F.struct(*columns).alias("row"),
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.sha2(F.col("body"), 256).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The input's columns, without the rows that :func:`mark_exact_duplicates` doesn't keep."""
    return mark_exact_duplicates(docs, **options).where("kept").select("row.*")


def _hot_hashes(rows: DataFrame) -> list[int]:
    """Hashes of the texts that hold more than ``1 / HOT_TEXTS`` of all rows: fewer than ``HOT_TEXTS``."""
    least = rows.count() / HOT_TEXTS
    return [r["hash"] for r in rows.groupBy("hash").count().where((F.col("count") > max(least, 1))).select("hash").collect()]


def _merge_parts(marked: DataFrame, hot_rows: DataFrame, best: Column) -> DataFrame:
    """Replace what each part of a split text found by what holds for the whole text."""
    parts = hot_rows.groupBy("hash", "body", "part").agg(best.alias("id"), F.count(F.lit(1)).alias("size"))
    whole = parts.groupBy("hash", "body").agg(best.alias("whole_id"), F.sum("size").alias("whole_size"), F.collect_list(F.struct("id")).alias("parts"))
    found = whole.select(F.col("hash").alias("hot_hash"), "whole_id", "whole_size", F.explode("parts.id").alias("part_id"))
    same_part = (F.col("hash") == F.col("hot_hash")) & F.col("keep_id").eqNullSafe(F.col("part_id"))
    return (
        marked.join(F.broadcast(found), same_part, "left")
        .withColumn("keep_id", F.when(F.col("hot_hash").isNull(), F.col("keep_id")).otherwise(F.col("whole_id")))
        .withColumn("group_size", F.coalesce("whole_size", "group_size"))
    )
