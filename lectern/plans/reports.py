"""Report jobs: the review report, the two correlation reports, the series export, and all of them together.

Each job computes its result, stores it as a table below an output folder (by default a fresh
folder under the session's shared root), writes its text report lines in order, and returns the
stored table, so collecting the result does not recompute the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import java_double_text
from lectern.operators import ordering
from lectern.operators import reviews as rv
from lectern.plans import reviews as review_tables
from lectern.plans import telemetry as telemetry_plans
from lectern.schemas import FACTORS, TARGET
from lectern.session import work_dir
from lectern.sources.sinks import write_ordered_lines, write_table, write_text_by_key

log = logging.getLogger(__name__)

SERIES = [TARGET] + FACTORS
THREE_WAY_COLUMNS = [
    "multiple_r",
    "partial_r",
    "semi_partial_r",
    "multiple_r_compat",
    "partial_r_compat",
    "semi_partial_r_compat",
]


def _line(label, value):
    return F.concat(label, F.lit(": "), value)


# ---------------------------------------------------------------------------------------------
def review_report_rows(catalog: DataFrame, start_year: int = 1992, end_year: int = 1998, k: int = 100) -> DataFrame:
    """The two review report rows (ord, label, value, line) computed from a stored catalog.

    Both figures come from a scan of the catalog with no join: the year filter reaches the scan,
    and the ranking is a per-task top-k of k rows.
    """
    count = rv.count_catalog_reviews_in_years(catalog, start_year, end_year).select(
        F.lit(1).alias("ord"),
        F.lit(f"reviews_{start_year}_{end_year}").alias("label"),
        F.col("n_reviews").cast("string").alias("value"),
    )
    top = rv.top_catalog_books_by_reviewer_age(catalog, k)
    ranked = top.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("mean_age")).alias("o"), "isbn", F.coalesce("author", F.lit("")).alias("a")))).alias("t")
    )
    authors = ranked.select(
        F.lit(2).alias("ord"),
        F.lit("top_books_authors").alias("label"),
        F.array_join(F.transform("t", lambda x: x["a"]), ", ").alias("value"),
    )
    rows = count.unionByName(authors)
    return rows.select(F.col("ord").cast("int").alias("ord"), "label", "value", _line(F.col("label"), F.col("value")).alias("line"))


REVIEW_REPORT_SQL = f"""
WITH n AS ({review_tables.COUNT_REVIEWS_IN_YEARS_SQL}),
top AS ({review_tables.TOP_BOOKS_BY_REVIEWER_AGE_SQL}),
rows AS (
  SELECT 1 AS ord, 'reviews_1992_1998' AS label, CAST(n_reviews AS VARCHAR) AS value FROM n
  UNION ALL
  SELECT 2, 'top_books_authors', COALESCE(string_agg(COALESCE(author, ''), ', ' ORDER BY mean_age DESC, isbn), '') FROM top)
SELECT CAST(ord AS INT) AS ord, label, value, label || ': ' || value AS line FROM rows
"""


def review_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the catalog, then report the 1992-1998 review count and the top-100 authors.

    Writes ``out/catalog`` (table), ``out/report_table`` (table) and ``out/report`` (text, in
    ord order). Returns the stored report rows.
    """
    out = out or work_dir(spark, "review_report")
    catalog = rv.build_catalog(
        review_tables.books(spark, folder), review_tables.readers(spark, folder), review_tables.ratings(spark, folder)
    )
    write_table(catalog, f"{out}/catalog")
    stored = spark.read.parquet(f"{out}/catalog")
    write_table(review_report_rows(stored), f"{out}/report_table")
    report = spark.read.parquet(f"{out}/report_table")
    export_metric_report(report, f"{out}/report")
    return report


# ---------------------------------------------------------------------------------------------
def series_lines(telemetry: DataFrame, series: list[str] | None = None, n: int = 100) -> DataFrame:
    """(series, line) for the first n lines: 'i, v_i' pairs joined by ', ' in line order.

    Values are the shortest decimal text of each double in Java layout; NULL is 'null'. The
    n-row head keeps the grouped lists at n elements whatever the table size.
    """
    series = series or SERIES
    head = ordering.head_rows(telemetry.select("line_no", *series), "line_no", n)
    long = head.select(
        "line_no",
        F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("v")) for s in series])),
    ).select("line_no", "series", java_double_text(F.col("v")).alias("v"))
    grouped = long.groupBy("series").agg(F.sort_array(F.collect_list(F.struct("line_no", "v"))).alias("vals"))
    return grouped.select(
        "series",
        F.array_join(F.transform("vals", lambda x, i: F.concat(i.cast("string"), F.lit(", "), x["v"])), ", ").alias("line"),
    )


def series_rows(telemetry: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Every value of each series as (series, idx, value), idx counting lines from 0 in line order.

    The unbounded form of the export: positions come from the distributed row numbering and
    no series is ever gathered into one row.
    """
    series = series or SERIES
    indexed = ordering.with_row_index(telemetry.select("line_no", *series), "line_no", "idx")
    return indexed.select(
        "idx", F.inline(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in series]))
    ).select("series", "idx", "value")


def export_indexed_series(telemetry: DataFrame, out: str, series: list[str] | None = None, n: int | None = 100) -> DataFrame:
    """Store the first n values of each series as indexed lines and write each series as a text
    output of its own (``out/series/series=<name>/``). Returns the stored (series, line) rows.

    With ``n=None`` every value is exported instead, as a table of (series, idx, value) rows
    partitioned by series under ``out/series_rows``, which is returned.
    """
    if n is None:
        series_rows(telemetry, series).write.mode("errorifexists").partitionBy("series").parquet(f"{out}/series_rows")
        return telemetry.sparkSession.read.parquet(f"{out}/series_rows")
    write_table(series_lines(telemetry, series, n), f"{out}/series_table")
    stored = telemetry.sparkSession.read.parquet(f"{out}/series_table")
    write_text_by_key(stored, "series", "line", f"{out}/series")
    return stored


def export_metric_report(lines: DataFrame, path: str) -> None:
    """Write report lines ('label: value', with an ``ord`` column) as one text output in ord order."""
    write_ordered_lines(lines, "line", ["ord"], path)


def telemetry_series_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the first 100 values of five series; each series is its own text output under ``out/series``."""
    out = out or work_dir(spark, "series_export")
    return export_indexed_series(telemetry_plans.telemetry(spark, folder), out)


def energy_report_lines(result: DataFrame) -> DataFrame:
    """'factor: r' lines of the energy correlation report (ord, line)."""
    return result.select("ord", _line(F.col("factor"), java_double_text(F.col("r"))).alias("line"))


def energy_correlation_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pearson r of energy rate with the four factors, stored and written as 'label: value' lines.

    Also exports the first 100 values of the five series. Returns (ord, factor, r).
    """
    out = out or work_dir(spark, "energy_report")
    write_table(telemetry_plans.energy_correlations(spark, folder), f"{out}/result")
    stored = spark.read.parquet(f"{out}/result")
    export_metric_report(energy_report_lines(stored), f"{out}/report")
    telemetry_series_export(spark, folder, out)
    return stored


def three_way_report_lines(result: DataFrame) -> DataFrame:
    """One 'label: value' line per three-way correlation value, in column order (ord, line)."""
    rows = [
        F.struct(F.lit(i + 1).alias("ord"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(THREE_WAY_COLUMNS)
    ]
    long = result.select(F.inline(F.array(*rows)))
    return long.select("ord", _line(F.col("label"), java_double_text(F.col("value"))).alias("line"))


def three_way_correlation_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Standard and as-recorded three-variable correlations, stored and written as report lines."""
    out = out or work_dir(spark, "three_way_report")
    write_table(telemetry_plans.three_way_correlations(spark, folder), f"{out}/result")
    stored = spark.read.parquet(f"{out}/result")
    export_metric_report(three_way_report_lines(stored), f"{out}/report")
    return stored


# ---------------------------------------------------------------------------------------------
def run_all_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the review, energy and three-way reports in turn and collect their lines.

    Each report writes its own outputs below ``out`` (``reviews/``, ``energy/``, ``three_way/``).
    A report that fails is logged and recorded in ``out/failures``; the others still run and
    their lines are returned as (report, ord, line).
    """
    out = out or work_dir(spark, "all_reports")
    jobs = [
        ("reviews", lambda: review_report(spark, folder, f"{out}/reviews").select("ord", "line")),
        ("energy", lambda: energy_report_lines(energy_correlation_report(spark, folder, f"{out}/energy"))),
        ("three_way", lambda: three_way_report_lines(three_way_correlation_report(spark, folder, f"{out}/three_way"))),
    ]
    parts, failures = [], []
    for name, job in jobs:
        try:
            lines = job().select(F.lit(name).alias("report"), F.col("ord").cast("int").alias("ord"), "line")
            write_table(lines, f"{out}/lines/report={name}")
            parts.append(name)
        except Exception as exc:  # one failing report must not hide the others
            log.exception("report %s failed", name)
            failures.append((name, f"{type(exc).__name__}: {exc}"))
    if failures:
        write_table(spark.createDataFrame(failures, "report string, error string"), f"{out}/failures")
    if not parts:
        raise RuntimeError(f"every report failed: {failures}")
    return spark.read.parquet(f"{out}/lines").select("report", "ord", "line")
