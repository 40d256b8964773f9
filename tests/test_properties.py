"""Laws the queries must obey whatever the data: invariances, equal flat and nested forms,
independence from partitioning, and plan shapes (one scan, no Python)."""

import contextlib
import io
import math
import re

from pyspark.sql import functions as F

from lectern.functions.stats import pearson
from lectern.operators import reviews as rv
from lectern.plans import reviews as review_plans
from lectern.plans import telemetry as plans


def _r(df, x, y):
    return df.agg(pearson(x, y)).first()[0]


def test_pearson_symmetric_and_unchanged_by_shift_and_scale(spark, sf001):
    t = plans.telemetry(spark, sf001).select("energy_rate", "cpu_usage")
    base = _r(t, "energy_rate", "cpu_usage")
    assert math.isclose(_r(t, "cpu_usage", "energy_rate"), base, rel_tol=1e-12)
    moved = t.select((F.col("energy_rate") * 1000 + 7).alias("e"), (F.col("cpu_usage") * 0.5 - 3).alias("c"))
    assert math.isclose(_r(moved, "e", "c"), base, rel_tol=1e-9)
    flipped = t.select((-F.col("energy_rate")).alias("e"), "cpu_usage")
    assert math.isclose(_r(flipped, "e", "cpu_usage"), -base, rel_tol=1e-12)


def test_partition_count_does_not_change_results(spark, sf001):
    t = plans.telemetry(spark, sf001)
    one = {r.factor: r.r for r in plans.corr.correlations_with_target(t.repartition(1), "energy_rate", plans.FACTORS).collect()}
    many = {r.factor: r.r for r in plans.corr.correlations_with_target(t.repartition(13), "energy_rate", plans.FACTORS).collect()}
    for f in plans.FACTORS:
        assert math.isclose(one[f], many[f], rel_tol=1e-12)
    idx_one = sorted(tuple(r) for r in plans.ordering.with_row_index(t.select("line_no").repartition(1), "line_no", buckets=3).collect())
    idx_many = sorted(tuple(r) for r in plans.ordering.with_row_index(t.select("line_no").repartition(11), "line_no", buckets=7).collect())
    assert idx_one == idx_many


def test_flat_and_nested_forms_agree(spark, odd):
    books, readers, ratings = review_plans.books(spark, odd), review_plans.readers(spark, odd), review_plans.ratings(spark, odd)
    catalog = rv.build_catalog(books, readers, ratings).cache()
    for start, end in ((1992, 1998), (0, 0), (2050, 2060)):
        flat = rv.count_reviews_in_years(books, readers, ratings, start, end).first()[0]
        nested = rv.count_catalog_reviews_in_years(catalog, start, end).first()[0]
        assert flat == nested
    flat_top = [tuple(r) for r in rv.top_books_by_reviewer_age(books, readers, ratings).collect()]
    nested_top = [tuple(r) for r in rv.top_catalog_books_by_reviewer_age(catalog).collect()]
    assert flat_top == nested_top
    assert rv.explode_catalog(catalog).count() == rv.join_ratings_users(rv.ratings_of_known_books(ratings, books), readers).count()
    catalog.unpersist()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_correlation_reports_scan_once_without_python(spark, sf001):
    for df in (
        plans.energy_correlations(spark, sf001),
        plans.three_way_correlations(spark, sf001),
        plans.telemetry_correlation_matrix(spark, sf001),
    ):
        text = _formatted(df)
        assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
        assert "Python" not in text and "ArrowEval" not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = _formatted(review_plans.count_reviews_in_years(spark, sf001))
    assert "GreaterThanOrEqual(year,1992)" in text and "LessThanOrEqual(year,1998)" in text
    assert "ReadSchema: struct<isbn:string,year:int>" in text
