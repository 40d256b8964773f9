"""Streaming reads of stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``{folder}/{name}.parquet`` as a stream of its files, with the table's schema.

    A table stored as a folder of files is streamed from that folder; a table stored as a
    single file is streamed from its parent folder, filtered to that file name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_batches(stream: DataFrame, store: Callable[[DataFrame, int], object], checkpoint: str, mode: str = "append") -> None:
    """Call ``store`` with each micro-batch that is available and its number, going on where ``checkpoint`` stopped."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    run_available(writer.foreachBatch(lambda batch, epoch: store(batch, epoch) and None).start())
