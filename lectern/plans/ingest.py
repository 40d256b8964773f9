"""From raw files to results in one call: review files to a stored catalog, a telemetry log to its reports.

Files and stored tables of raw lines go through the same rules. Each line is parsed once; lines that its
source's rules reject are stored in a quarantine and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import java_double_text
from lectern.operators import correlation as corr
from lectern.operators import reviews as rv
from lectern.plans import raw
from lectern.plans.reports import THREE_WAY_COLUMNS, export_indexed_series, export_metric_report
from lectern.schemas import FACTORS, TARGET
from lectern.session import work_dir
from lectern.sources import delimited as dl
from lectern.sources.files import read_raw_lines
from lectern.sources.sinks import write_table


def _catalog(lines: dict[str, DataFrame], out: str) -> DataFrame:
    """Store and return the catalog of header-free users, books and ratings lines."""
    tables = {s: raw.store_scan(part, s, f"{out}/parsed/{s}", f"{out}/quarantine/{s}") for s, part in lines.items()}
    write_table(rv.build_catalog(tables[dl.BOOKS], tables[dl.USERS], tables[dl.RATINGS]), f"{out}/catalog")
    return next(iter(tables.values())).sparkSession.read.parquet(f"{out}/catalog")


def review_files_to_catalog(
    spark: SparkSession, users: str, books: str, ratings: str, out: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the three review files and store a catalog: one row per book line with its reviews nested.

    Stores ``out/catalog`` and the rejected lines of each file under ``out/quarantine``. Nothing is
    deduplicated: a repeated book line is another row, a repeated reader or rating line repeats reviews.
    """
    paths = {dl.USERS: users, dl.BOOKS: books, dl.RATINGS: ratings}
    lines = {source: read_raw_lines(spark, path, source, encoding) for source, path in paths.items()}
    return _catalog(lines, out or work_dir(spark, "catalog_from_files"))


def review_lines_to_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The same catalog from review files whose lines are kept in the ``raw_lines`` table."""
    lines = dl.drop_header_rows(raw.raw_lines(spark, folder))
    return _catalog({source: lines for source in dl.CSV_SOURCES}, out or work_dir(spark, "catalog_from_lines"))


def telemetry_report(telemetry: DataFrame | str, out: str, spark: SparkSession | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Correlations of energy rate with the four factors, then its three-variable ones with link speed.

    ``telemetry`` is a parsed table, or the path of a log file, for which ``spark`` must be given; its
    rejected lines are stored in ``out/quarantine``. Stores ten rows (ord, label, value) in
    ``out/result``, writes them as 'label: value' lines to ``out/report`` and exports the first values of the
    five series. Undefined values are NULL and keep their row.
    """
    if isinstance(telemetry, str):
        return telemetry_report(_parsed_log(read_raw_lines(spark, telemetry, dl.TELEMETRY, encoding), out), out)
    single = corr.correlations_with_target(telemetry, TARGET, FACTORS).select("ord", F.col("factor").alias("label"), F.col("r").alias("value"))
    three = corr.three_way_correlations(telemetry, TARGET, "wifi_link_speed", "wifi_signal_strength")
    named = [
        F.struct(F.lit(i).alias("ord"), F.lit(name).alias("label"), F.col(name).alias("value"))
        for i, name in enumerate(THREE_WAY_COLUMNS, len(FACTORS) + 1)
    ]
    rows = single.unionByName(three.select(F.inline(F.array(*named))))
    write_table(rows.select(F.col("ord").cast("int").alias("ord"), "label", F.col("value").cast("double").alias("value")), f"{out}/result")
    stored = telemetry.sparkSession.read.parquet(f"{out}/result")
    export_metric_report(stored.select("ord", F.concat("label", F.lit(": "), java_double_text(F.col("value"))).alias("line")), f"{out}/report")
    export_indexed_series(telemetry, out)
    return stored


def _parsed_log(lines: DataFrame, out: str) -> DataFrame:
    """Typed telemetry rows of a log's lines, stored below ``out``."""
    return raw.store_scan(lines, dl.TELEMETRY, f"{out}/parsed", f"{out}/quarantine").withColumnRenamed("line_id", "line_no")


def telemetry_lines_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The report on the telemetry log whose lines are kept in the ``raw_lines`` table."""
    out = out or work_dir(spark, "telemetry_log")
    return telemetry_report(_parsed_log(raw.raw_lines(spark, folder), out), out)
