"""Queries over ``raw_lines``: header removal, field splitting, typed scans and the malformed-line report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources import delimited as dl
from lectern.session import read_table, work_dir
from lectern.sources.sinks import write_table


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines").select("line_id", "source", "line")


DROP_HEADER_ROWS_SQL = """
WITH h AS (
  SELECT source, arg_min(line, line_id) AS header FROM raw_lines
  WHERE source IN ('users.csv', 'books.csv', 'ratings.csv') GROUP BY source)
SELECT r.line_id, r.source, r.line
FROM raw_lines r LEFT JOIN h ON r.source = h.source
WHERE h.header IS NULL OR r.line <> h.header
"""


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines without any repeat of their review source's header line."""
    return dl.drop_header_rows(raw_lines(spark, folder))


def parse_delimited_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line split into positioned, unquoted fields (line_id, field_no, value)."""
    return dl.parse_delimited_fields(raw_lines(spark, folder))


def store_scan(lines: DataFrame, source: str, parsed: str, quarantine: str) -> DataFrame:
    """Parse the header-free ``lines`` of ``source`` once and return its valid rows.

    All parsed lines are stored at ``parsed`` with the reason why a line is invalid, and the invalid ones
    apart at ``quarantine``.
    """
    write_table(dl.parse_source(lines, source), parsed)
    stored = lines.sparkSession.read.parquet(parsed)
    invalid = stored.filter(F.col("reason").isNotNull())
    write_table(invalid.select("line_id", F.lit(source).alias("source"), "line", "reason"), quarantine)
    return stored.filter(F.col("reason").isNull()).drop("line", "reason")


def _scan_job(spark: SparkSession, folder: str, source: str, table: str, out: str | None) -> DataFrame:
    """Parse one source: typed rows to ``out/<table>``, invalid lines to ``out/quarantine``.

    Returns the stored typed table.
    """
    out = out or work_dir(spark, f"scan_{table}")
    lines = raw_lines(spark, folder).filter(F.col("source") == source)
    if source in dl.CSV_SOURCES:
        lines = dl.drop_header_rows(lines)
    write_table(store_scan(lines, source, f"{out}/parsed", f"{out}/quarantine"), f"{out}/{table}")
    return spark.read.parquet(f"{out}/{table}")


def scan_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid users lines as typed reader rows (line_id, user_id, location, age), stored with a quarantine."""
    return _scan_job(spark, folder, dl.USERS, "readers", out)


def scan_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid books lines as typed rows of their first five fields, stored with a quarantine."""
    return _scan_job(spark, folder, dl.BOOKS, "books", out)


def scan_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid ratings lines as typed rows (line_id, user_id, isbn, rating), stored with a quarantine."""
    return _scan_job(spark, folder, dl.RATINGS, "ratings", out)


def scan_telemetry(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid telemetry log lines as the 14 typed fields with their line_id, stored with a quarantine."""
    return _scan_job(spark, folder, dl.TELEMETRY, "telemetry", out)


def malformed_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that no scan accepts and that are not headers, with a reason."""
    return dl.malformed_line_report(raw_lines(spark, folder))
