"""Student queries checked against their reference SQL on DuckDB."""

import pytest

from lectern.plans import raw as raw_plans
from lectern.plans import students as plans
from tests.compare import assert_same_rows

CASES = [
    ("student_summary", plans.student_summary, plans.STUDENT_SUMMARY_SQL),
    ("student_course_stats", plans.student_course_stats, plans.STUDENT_COURSE_STATS_SQL),
    ("student_record_mismatches", plans.student_record_mismatches, plans.STUDENT_RECORD_MISMATCHES_SQL),
    ("drop_header_rows", raw_plans.drop_header_rows, raw_plans.DROP_HEADER_ROWS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, odd, duck_odd, name, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)
    assert_same_rows(query(spark, odd), duck_odd, sql)
