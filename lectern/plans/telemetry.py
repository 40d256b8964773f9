"""Telemetry queries over the ``telemetry`` table of a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import correlation as corr
from lectern.operators import ordering
from lectern.operators import regression
from lectern.operators import telemetry as tm
from lectern.operators.bootstrap import correlation_intervals
from lectern.operators.rank_correlation import rank_correlations
from lectern.schemas import FACTORS, MEASURES, TARGET, TELEMETRY_COLUMNS
from lectern.session import read_table, work_dir
from lectern.sources.sinks import write_table

log = logging.getLogger(__name__)


def telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry").select(*TELEMETRY_COLUMNS)


def pearson_sql(x: str, y: str) -> str:
    """Reference SQL for the population Pearson r of x and y, NULL when undefined."""
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


def _g(e: str) -> str:
    return f"(CASE WHEN ({e}) >= 1e-12 THEN ({e}) END)"


_VALID_SQL = """cpu_usage BETWEEN 0 AND 1 AND distance_traveled >= 0
  AND (screen_brightness BETWEEN 0 AND 255 OR screen_brightness = -1)
  AND battery_voltage BETWEEN 0 AND 5
  AND wifi_signal_strength > -100 AND wifi_signal_strength < 0
  AND battery_temperature >= 0"""

_NUMERATOR_SQL = "(CASE WHEN a*a + b*b - 2*a*b*c < 0 THEN 0 ELSE a*a + b*b - 2*a*b*c END)"

_STANDARD_SQL = f"""sqrt({_NUMERATOR_SQL} / {_g('1 - c*c')}) AS multiple_r,
       (a - b*c) / sqrt({_g('1 - b*b')} * {_g('1 - c*c')}) AS partial_r,
       (a - b*c) / sqrt({_g('1 - c*c')}) AS semi_partial_r"""

_COMPAT_SQL = f"""sqrt({_NUMERATOR_SQL} / {_g('1 - c')}) AS multiple_r_compat,
       (a - a*c) / sqrt({_g('1 - a*a')} * {_g('1 - c*c')}) AS partial_r_compat,
       (a - a*c) / sqrt({_g('1 - c*c')}) AS semi_partial_r_compat"""

# NULL also where the value under a root is tiny.
_STRICT_SQL = f"""sqrt({_g(f"(a*a + b*b - 2*a*b*c) / {_g('1 - c*c')}")}) AS multiple_r,
       (a - b*c) / sqrt({_g('(1 - b*b) * (1 - c*c)')}) AS partial_r,
       (a - b*c) / sqrt({_g('1 - c*c')}) AS semi_partial_r"""

_ABC_SQL = f"""count(*) AS n, {pearson_sql('energy_rate', 'wifi_link_speed')} AS a,
         {pearson_sql('energy_rate', 'wifi_signal_strength')} AS b,
         {pearson_sql('wifi_link_speed', 'wifi_signal_strength')} AS c"""


PROJECT_METRICS_SQL = (
    "SELECT line_no, energy_rate, cpu_usage, screen_brightness, wifi_link_speed, wifi_signal_strength FROM telemetry"
)


def project_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """line_no and the five measures used by the correlation jobs."""
    return tm.project_metrics(telemetry(spark, folder))


FILTER_VALID_TELEMETRY_SQL = f"SELECT {', '.join(TELEMETRY_COLUMNS)} FROM telemetry WHERE {_VALID_SQL}"


def filter_valid_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry lines whose values lie within the documented ranges."""
    return tm.filter_valid_telemetry(telemetry(spark, folder))


ENERGY_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ord, '{f}' AS factor, {pearson_sql(TARGET, f)} AS r FROM telemetry" for i, f in enumerate(FACTORS)
)


ENERGY_CORRELATIONS_ON_ALL_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ord, '{f}' AS factor, regr_count({f}, {TARGET}) AS n, {pearson_sql(TARGET, f)} AS r FROM telemetry"
    for i, f in enumerate(FACTORS)
)


def energy_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of energy rate with the four factors on all lines (ord, factor, r), one scan."""
    return corr.correlations_with_target(telemetry(spark, folder), TARGET, FACTORS).select("ord", "factor", "r")


def energy_rank_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman's and Kendall's correlation of energy rate with the four factors, which unavailable codes hardly distort."""
    return rank_correlations(telemetry(spark, folder), TARGET, FACTORS)


def energy_correlation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of energy rate with each factor, and the 95% interval that other samples of lines would give."""
    return correlation_intervals(telemetry(spark, folder), "line_no", TARGET, FACTORS)


COVARIANCE_POP_PAIRS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS factor, regr_count({f}, {TARGET}) AS n, covar_pop({TARGET}, {f}) AS cov FROM telemetry"
    for f in FACTORS
)


def covariance_pop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Population covariance of energy rate with each factor, and the rows used."""
    return corr.covariance_pairs(telemetry(spark, folder), TARGET, FACTORS)


THREE_WAY_CORRELATIONS_SQL = f"""
WITH m AS (
  SELECT {_ABC_SQL}
  FROM telemetry
  WHERE energy_rate IS NOT NULL AND wifi_link_speed IS NOT NULL AND wifi_signal_strength IS NOT NULL)
SELECT {_STANDARD_SQL},
       {_COMPAT_SQL}
FROM m
"""


THREE_WAY_CORRELATIONS_WITH_N_SQL = f"""
WITH m AS (
  SELECT {_ABC_SQL}
  FROM telemetry
  WHERE energy_rate IS NOT NULL AND wifi_link_speed IS NOT NULL AND wifi_signal_strength IS NOT NULL)
SELECT n, {_STANDARD_SQL},
       {_COMPAT_SQL}
FROM m
"""


def three_way_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Multiple, partial and semi-partial r of energy rate with link speed given signal strength."""
    out = corr.three_way_correlations(telemetry(spark, folder), TARGET, "wifi_link_speed", "wifi_signal_strength")
    return out.drop("n")


NUMERIC_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS name, count({c}) AS n, avg({c}) AS mean, stddev_pop({c}) AS stddev FROM telemetry"
    for c in MEASURES
)


def numeric_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population standard deviation of every numeric measure."""
    return tm.numeric_column_summary(telemetry(spark, folder), MEASURES)


ENERGY_CORRELATIONS_ON_VALID_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ord, '{f}' AS factor, regr_count({f}, {TARGET}) AS n, {pearson_sql(TARGET, f)} AS r "
    f"FROM telemetry WHERE {_VALID_SQL}"
    for i, f in enumerate(FACTORS)
)


def energy_correlations_on_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The four energy-rate correlations over in-range lines only."""
    return corr.correlations_with_target(tm.filter_valid_telemetry(telemetry(spark, folder)), TARGET, FACTORS)


THREE_WAY_CORRELATIONS_ON_VALID_ROWS_SQL = f"""
WITH m AS (
  SELECT {_ABC_SQL}
  FROM telemetry
  WHERE {_VALID_SQL} AND energy_rate IS NOT NULL AND wifi_link_speed IS NOT NULL)
SELECT n, {_STRICT_SQL}
FROM m
"""


def three_way_correlations_on_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Standard three-variable correlations over in-range lines with energy and link speed present."""
    valid = tm.filter_valid_telemetry(telemetry(spark, folder))
    return corr.three_way_correlations(valid, TARGET, "wifi_link_speed", "wifi_signal_strength", compat=False, strict=True)


TELEMETRY_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS col_x, '{y}' AS col_y, regr_count({y}, {x}) AS n, {pearson_sql(x, y)} AS r FROM telemetry"
    for x in sorted(MEASURES)
    for y in sorted(MEASURES)
    if x < y
)


def telemetry_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every unordered pair of the eight numeric measures (28 rows), one scan."""
    return corr.correlation_matrix(telemetry(spark, folder), MEASURES)


_BY_NETWORK = {"r_cpu": "cpu_usage", "r_screen": "screen_brightness", "r_speed": "wifi_link_speed", "r_strength": "wifi_signal_strength"}

ENERGY_CORRELATION_BY_NETWORK_TYPE_SQL = (
    "SELECT network_type, count(*) AS n_rows, "
    + ", ".join(f"{pearson_sql(TARGET, f)} AS {name}" for name, f in _BY_NETWORK.items())
    + " FROM telemetry GROUP BY network_type"
)


def energy_correlation_by_network_type(spark: SparkSession, folder: str) -> DataFrame:
    """The four energy-rate correlations per network type."""
    return corr.correlations_by_group(telemetry(spark, folder), "network_type", TARGET, _BY_NETWORK)


def _profile_sql(name: str) -> str:
    codes = tm.UNAVAILABLE_CODES.get(name)
    code = f"count(*) FILTER (WHERE {name} IN ({', '.join(str(c) for c in codes)}))" if codes else "0"
    ranges = {
        "cpu_usage": "cpu_usage BETWEEN 0 AND 1",
        "distance_traveled": "distance_traveled >= 0",
        "screen_brightness": "(screen_brightness BETWEEN 0 AND 255 OR screen_brightness = -1)",
        "battery_voltage": "battery_voltage BETWEEN 0 AND 5",
        "wifi_signal_strength": "(wifi_signal_strength > -100 AND wifi_signal_strength < 0)",
        "battery_temperature": "battery_temperature >= 0",
    }
    invalid = f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT {ranges[name]})" if name in ranges else "0"
    return (
        f"SELECT '{name}' AS name, count(*) AS n_rows, count(*) FILTER (WHERE {name} IS NULL) AS n_null, "
        f"CAST({code} AS BIGINT) AS n_code, CAST({invalid} AS BIGINT) AS n_invalid FROM telemetry"
    )


TELEMETRY_SENTINEL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in MEASURES)


def telemetry_sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Unavailable codes, NULLs and out-of-range values per measure, before cleaning."""
    return tm.sentinel_profile(telemetry(spark, folder))


ENERGY_BY_BRIGHTNESS_BAND_SQL = """
SELECT CASE WHEN screen_brightness IS NULL THEN NULL
            WHEN screen_brightness = -1 THEN 'auto'
            WHEN screen_brightness BETWEEN 0 AND 255 THEN CAST(CAST(floor(screen_brightness / 32) * 32 AS BIGINT) AS VARCHAR)
            ELSE 'invalid' END AS band,
       count(*) AS n_rows, count(energy_rate) AS n_energy, avg(energy_rate) AS mean_energy,
       stddev_pop(energy_rate) AS stddev_energy
FROM telemetry GROUP BY 1
"""


def energy_by_brightness_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean energy rate by screen brightness band, automatic brightness apart."""
    return tm.energy_by_brightness_band(telemetry(spark, folder))


ENERGY_ROLLUP_BY_NETWORK_AND_HEALTH_SQL = """
SELECT CAST(CASE grouping(network_type, battery_health) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INT) AS level,
       network_type, battery_health, count(*) AS n_rows, count(energy_rate) AS n_energy, avg(energy_rate) AS mean_energy
FROM telemetry GROUP BY ROLLUP (network_type, battery_health)
"""


def energy_rollup_by_network_and_health(spark: SparkSession, folder: str) -> DataFrame:
    """Energy statistics by network type and battery health with subtotals and a grand total."""
    return tm.energy_rollup_by_network_and_health(telemetry(spark, folder))


_VALUES = [c for c in TELEMETRY_COLUMNS if c != "line_no"]

SETTINGS = ["battery_health", "mobile_data_activity", "mobile_data_status", "mobile_network_type", "network_type", "roaming_enabled"]

CATEGORICAL_SETTING_EFFECTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS setting, count(*) AS n, count(DISTINCT {s}) AS n_values,
       CASE WHEN min(energy_rate) < max(energy_rate) THEN 1 - sum((energy_rate - group_mean) ** 2) / sum((energy_rate - mean) ** 2) END AS effect
FROM (SELECT {s}, energy_rate, avg(energy_rate) OVER (PARTITION BY {s}) AS group_mean, avg(energy_rate) OVER () AS mean
      FROM telemetry WHERE {s} IS NOT NULL AND energy_rate IS NOT NULL)"""
    for s in SETTINGS
)


def categorical_setting_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the variation in energy rate that each categorical setting explains."""
    return tm.categorical_effects(telemetry(spark, folder), SETTINGS)


TELEMETRY_REPEATED_LINES_SQL = (
    "SELECT min(line_no) AS first_line_no, count(*) AS n_lines, energy_rate FROM telemetry "
    f"GROUP BY {', '.join(_VALUES)} HAVING count(*) >= 2"
)


def telemetry_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of lines whose fourteen values repeat exactly."""
    return tm.telemetry_repeated_lines(telemetry(spark, folder))


TOP_ENERGY_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY energy_rate DESC, line_no) AS INT) AS rank,
       line_no, energy_rate, cpu_usage, screen_brightness, network_type
FROM telemetry WHERE energy_rate IS NOT NULL
ORDER BY energy_rate DESC, line_no LIMIT 100
"""


def top_energy_lines(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k lines with the highest energy rate, ranked from 1."""
    t = telemetry(spark, folder).filter(F.col(TARGET).isNotNull())
    cols = ["line_no", TARGET, "cpu_usage", "screen_brightness", "network_type"]
    top = ordering.top_k(t.select(*cols), TARGET, k, ["line_no"], rank="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), *cols)


HEAD_ROWS_SQL = f"SELECT {', '.join(TELEMETRY_COLUMNS)} FROM telemetry ORDER BY line_no LIMIT 100"


def head_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first n telemetry lines in line order."""
    return ordering.head_rows(telemetry(spark, folder), "line_no", n)


WITH_ROW_INDEX_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS idx FROM telemetry"


def with_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every telemetry line numbered from 0 in line order."""
    return ordering.with_row_index(telemetry(spark, folder).select("line_no"), "line_no", "idx")


ZIP_BY_POSITION_SQL = """
WITH a AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS idx, energy_rate FROM telemetry WHERE energy_rate IS NOT NULL),
     b AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS idx, cpu_usage FROM telemetry WHERE cpu_usage IS NOT NULL)
SELECT a.idx, a.energy_rate, b.cpu_usage FROM a JOIN b ON a.idx = b.idx
"""


def zip_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The i-th non-NULL energy rate paired with the i-th non-NULL CPU load, in line order.

    Both series lengths are counted first (one small aggregate) and logged, with a warning when
    they differ, since pairs beyond the shorter series are not output.
    """
    lengths = zip_lengths(spark, folder).first()
    log.info("zip_by_position: %d energy rates, %d CPU loads", lengths["len_energy_rate"], lengths["len_cpu_usage"])
    if lengths["lengths_differ"]:
        log.warning(
            "zip_by_position: series lengths differ (%d energy rates, %d CPU loads); only the first %d pairs are output",
            lengths["len_energy_rate"],
            lengths["len_cpu_usage"],
            min(lengths["len_energy_rate"], lengths["len_cpu_usage"]),
        )
    return ordering.zip_by_position(telemetry(spark, folder), "line_no", TARGET, "cpu_usage")


def zip_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Lengths of the two zipped series and whether they differ (one row, one scan)."""
    t = telemetry(spark, folder)
    return t.agg(F.count(TARGET).alias("len_energy_rate"), F.count("cpu_usage").alias("len_cpu_usage")).withColumn(
        "lengths_differ", F.col("len_energy_rate") != F.col("len_cpu_usage")
    )


def sample_telemetry(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded, uniform sample of about ``fraction`` of the telemetry lines."""
    cols = ["line_no", TARGET, "cpu_usage", "screen_brightness", "wifi_link_speed", "wifi_signal_strength", "network_type"]
    return tm.sample_rows(telemetry(spark, folder).select(*cols), "line_no", fraction, seed)


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_energy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of energy rate over all lines."""
    return tm.approx_quantiles(telemetry(spark, folder), TARGET, QUANTILES)


def multiple_correlation_all_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Multiple correlation of energy rate with all four factors together."""
    return regression.multiple_correlation(telemetry(spark, folder), TARGET, FACTORS)


def energy_factor_regression(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Least-squares coefficients of energy rate on the four factors over in-range lines.

    The (term, coef) table is saved at ``out`` for scoring with
    :func:`lectern.operators.regression.score_linear`; the stored table is returned.
    """
    out = out or work_dir(spark, "energy_regression")
    valid = tm.filter_valid_telemetry(telemetry(spark, folder)).filter(
        F.col(TARGET).isNotNull() & F.col("wifi_link_speed").isNotNull()
    )
    write_table(regression.least_squares(valid, TARGET, FACTORS), out)
    return spark.read.parquet(out)


def energy_partial_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Partial correlation of energy rate with each factor, the other three held fixed."""
    return regression.partial_correlations(telemetry(spark, folder), TARGET, FACTORS)
