"""Streaming jobs over the telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import correlation as corr
from lectern.operators import telemetry as tm
from lectern.plans.telemetry import FILTER_VALID_TELEMETRY_SQL, THREE_WAY_CORRELATIONS_WITH_N_SQL
from lectern.plans.telemetry import ENERGY_CORRELATIONS_ON_ALL_ROWS_SQL
from lectern.schemas import FACTORS, TARGET, TELEMETRY_COLUMNS
from lectern.session import work_dir
from lectern.streaming.sources import run_available, run_batches, table_stream


def _start(stream_writer, checkpoint: str):
    return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def streaming_energy_correlation(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Energy-rate correlations with the four factors, maintained over a telemetry stream.

    The running state is one row of mergeable moments per factor in the checkpointed state
    store, so batch boundaries change nothing beyond rounding. Each batch replaces the stored
    rows (ord, factor, n, r).
    """
    out = out or work_dir(spark, "stream_energy_correlation")
    found = corr.correlations_with_target(table_stream(spark, folder, "telemetry", max_files_per_trigger), TARGET, FACTORS)
    _keep_result(found.select(F.col("ord").cast("int").alias("ord"), "factor", "n", "r"), out)
    return spark.read.parquet(f"{out}/result")


def _keep_result(totals: DataFrame, out: str) -> None:
    """Overwrite ``out/result`` with the few rows of ``totals`` after each micro-batch."""
    run_batches(totals, lambda batch, _: batch.coalesce(1).write.mode("overwrite").parquet(f"{out}/result"), f"{out}/checkpoint", "complete")


def streaming_three_way_correlations(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Standard and as-recorded three-variable correlations maintained over a telemetry stream.

    A global stateful aggregation keeps n and the three pairwise correlations' moments; after
    each batch the one-row result is recomputed from them and overwritten.
    """
    out = out or work_dir(spark, "stream_three_way")
    stream = table_stream(spark, folder, "telemetry", max_files_per_trigger)
    moments = corr.three_way_moments(stream, TARGET, "wifi_link_speed", "wifi_signal_strength")

    _keep_result(corr.three_way_from_moments(moments), out)
    return spark.read.parquet(f"{out}/result")


def streaming_telemetry_validation(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Split a telemetry stream into in-range rows (``out/valid``) and a quarantine (``out/quarantine``).

    Both outputs are Parquet file sinks, whose commit log makes every row appear exactly once
    even when a batch is retried after a failure. Returns the valid rows.
    """
    out = out or work_dir(spark, "stream_validation")
    stream = table_stream(spark, folder, "telemetry", max_files_per_trigger).select(*TELEMETRY_COLUMNS)
    valid = stream.filter(tm.in_range())
    failing = stream.filter(~tm.in_range())
    q1 = _start(valid.writeStream.format("parquet").option("path", f"{out}/valid"), f"{out}/checkpoint_valid")
    q2 = _start(failing.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/checkpoint_quarantine")
    run_available(q1)
    run_available(q2)
    return spark.read.parquet(f"{out}/valid")


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """The out-of-range rows written by :func:`streaming_telemetry_validation`."""
    return spark.read.parquet(f"{out}/quarantine")


# Reference SQL of the final results, over the whole table.
STREAMING_ENERGY_CORRELATION_SQL = ENERGY_CORRELATIONS_ON_ALL_ROWS_SQL
STREAMING_THREE_WAY_CORRELATIONS_SQL = THREE_WAY_CORRELATIONS_WITH_N_SQL
STREAMING_TELEMETRY_VALIDATION_SQL = FILTER_VALID_TELEMETRY_SQL
