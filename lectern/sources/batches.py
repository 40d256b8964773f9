"""Tables that grow by numbered batches, each a partition of its own.

A batch is written in overwrite mode, so writing it again changes nothing. What the table holds now follows from
grouping its rows. Now and then a batch is stored together with all before it, as a summary; readers then start
from the latest summary and skip what it covers. Such older partitions can be deleted at any time.

Layout: ``{table}/version=<v>/batch=<n>/``, with version 0 for single batches and higher ones for summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_EVERY = 50


def write_batch(rows: DataFrame, table: str, batch: int, version: int = 0) -> None:
    """Store ``rows`` as the given batch of the table, in place of what it held."""
    rows.write.mode("overwrite").parquet(f"{table}/version={version}/batch={batch}")


def read_partitions(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All stored rows with their ``version`` and ``batch``, superseded ones too."""
    parts = [T.StructField("version", T.IntegerType()), T.StructField("batch", T.LongType())]
    return spark.read.schema(T.StructType([*schema.fields, *parts])).parquet(table)


def latest_summary(stored: DataFrame) -> tuple[int, int]:
    """Last batch that the latest summary covers and that summary's version; (-1, 0) without one."""
    found = stored.where("version > 0").agg(F.max(F.struct("batch", "version"))).first()[0]
    return (found["batch"], found["version"]) if found else (-1, 0)


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows that count now: the latest summary and all batches after it, or only those ``before`` a batch."""
    stored = read_partitions(spark, table, schema)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    batch, version = latest_summary(stored)
    single, summary = F.col("version") == 0, F.col("version") == version
    return stored.where((single & (F.col("batch") > batch)) | (summary & (F.col("batch") == batch))).select(*schema.fieldNames())


def add_batch(rows: DataFrame, table: str, batch: int, combine: Callable[[DataFrame], DataFrame], every: int = SUMMARY_EVERY) -> None:
    """Store a batch; at every ``every``-th one, what ``combine`` makes of it and all before it."""
    if batch and batch % every == 0:
        rows = combine(read_batches(rows.sparkSession, table, rows.schema, before=batch).unionByName(rows))
    write_batch(rows, table, batch, version=int(batch > 0 and batch % every == 0))
