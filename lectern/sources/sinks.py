"""Writing tables and ordered text outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``; the caller picks the save mode."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_ordered_lines(df: DataFrame, line: str | Column, order_by: list[str], path: str, mode: str = "errorifexists") -> None:
    """Write a small report as one text output, one line per row, in ``order_by`` order.

    Reports hold a handful of lines, so one task sorts and writes them.
    """
    text = F.col(line) if isinstance(line, str) else line
    lines = df.select(text.alias("value"), F.struct(*order_by).alias("_order"))
    lines.repartition(1).sortWithinPartitions("_order").select("value").write.mode(mode).text(path)


def write_text_by_key(df: DataFrame, key: str, line: str, path: str, mode: str = "errorifexists") -> None:
    """Write each ``key`` value's lines as a text output of its own (``path/key=value/``)."""
    df.select(key, F.col(line).alias("value")).repartition(key).write.mode(mode).partitionBy(key).text(path)
