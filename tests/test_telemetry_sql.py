"""Telemetry queries checked against their reference SQL on DuckDB over the same tables."""

import pytest

from lectern.plans import telemetry as plans
from tests.compare import assert_same_rows

CASES = [
    ("project_metrics", plans.project_metrics, plans.PROJECT_METRICS_SQL, False),
    ("filter_valid_telemetry", plans.filter_valid_telemetry, plans.FILTER_VALID_TELEMETRY_SQL, False),
    ("energy_correlations", plans.energy_correlations, plans.ENERGY_CORRELATIONS_SQL, False),
    ("covariance_pop_pairs", plans.covariance_pop_pairs, plans.COVARIANCE_POP_PAIRS_SQL, False),
    ("three_way_correlations", plans.three_way_correlations, plans.THREE_WAY_CORRELATIONS_SQL, False),
    ("numeric_column_summary", plans.numeric_column_summary, plans.NUMERIC_COLUMN_SUMMARY_SQL, False),
    ("energy_correlations_on_valid_rows", plans.energy_correlations_on_valid_rows, plans.ENERGY_CORRELATIONS_ON_VALID_ROWS_SQL, False),
    ("three_way_correlations_on_valid_rows", plans.three_way_correlations_on_valid_rows, plans.THREE_WAY_CORRELATIONS_ON_VALID_ROWS_SQL, False),
    ("telemetry_correlation_matrix", plans.telemetry_correlation_matrix, plans.TELEMETRY_CORRELATION_MATRIX_SQL, False),
    ("energy_correlation_by_network_type", plans.energy_correlation_by_network_type, plans.ENERGY_CORRELATION_BY_NETWORK_TYPE_SQL, False),
    ("telemetry_sentinel_profile", plans.telemetry_sentinel_profile, plans.TELEMETRY_SENTINEL_PROFILE_SQL, False),
    ("energy_by_brightness_band", plans.energy_by_brightness_band, plans.ENERGY_BY_BRIGHTNESS_BAND_SQL, False),
    ("energy_rollup_by_network_and_health", plans.energy_rollup_by_network_and_health, plans.ENERGY_ROLLUP_BY_NETWORK_AND_HEALTH_SQL, False),
    ("telemetry_repeated_lines", plans.telemetry_repeated_lines, plans.TELEMETRY_REPEATED_LINES_SQL, False),
    ("top_energy_lines", plans.top_energy_lines, plans.TOP_ENERGY_LINES_SQL, True),
    ("head_rows", plans.head_rows, plans.HEAD_ROWS_SQL, True),
    ("with_row_index", plans.with_row_index, plans.WITH_ROW_INDEX_SQL, False),
    ("categorical_setting_effects", plans.categorical_setting_effects, plans.CATEGORICAL_SETTING_EFFECTS_SQL, False),
    ("zip_by_position", plans.zip_by_position, plans.ZIP_BY_POSITION_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_sf001(spark, sf001, duck_sf001, name, query, sql, ordered):
    assert_same_rows(query(spark, sf001), duck_sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd(spark, odd, duck_odd, name, query, sql, ordered):
    assert_same_rows(query(spark, odd), duck_odd, sql, ordered=ordered)
