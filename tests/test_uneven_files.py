"""Results over tables of several files, where partial results are merged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lectern.functions.isbn import isbn_form
from lectern.functions.stats import pearson
from lectern.operators.regression import multiple_correlation, partial_correlations
from lectern.operators.sketches import approx_top_keys
from lectern.plans import catalog_store
from lectern.streaming.ratings import streaming_reviews_per_day


def _constant_factor(spark):
    rows = spark.range(588).select((F.rand(3) / 7).alias("y"), F.lit(-1.1).alias("x"), F.rand(5).alias("z"))
    return rows.repartition(12)


def test_constant_column_has_no_correlation(spark):
    row = _constant_factor(spark).agg(pearson("x", "y").alias("none"), pearson("z", "y").alias("some")).first()
    assert row["none"] is None and row["some"] is not None


def test_constant_factor_has_no_unique_fit(spark):
    rows = _constant_factor(spark)
    assert multiple_correlation(rows, "y", ["x", "z"]).first()["multiple_r"] is None
    assert {r["factor"]: r["partial_r"] for r in partial_correlations(rows, "y", ["x", "z"]).collect()}["x"] is None


def test_daily_counts_keep_rows_of_any_lateness(spark, odd, scratch):
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    ratings.repartition(3).write.parquet(f"{scratch}/tables/ratings.parquet")
    got = streaming_reviews_per_day(spark, f"{scratch}/tables", out=f"{scratch}/out", max_files_per_trigger=1)
    assert got.agg(F.sum("n_ratings")).first()[0] == ratings.where("rated_at is not null").count()


def test_top_keys_are_found_among_equally_common_ones(spark):
    rows = spark.range(40_000).select((F.col("id") % 20_000).cast("string").alias("key")).repartition(6)
    assert approx_top_keys(rows, "key", k=20).count() == 20


def test_identifier_with_line_break_is_no_isbn(spark):
    rows = spark.createDataFrame([("080442957X",), ("080442957X\n",), ("9780306406157\r",)], "isbn string")
    assert [r[0] for r in rows.select(isbn_form("isbn")).collect()] == ["isbn10", "other", "other"]


def test_second_upsert_changes_nothing(spark, sf0001, scratch):
    root = os.path.join(scratch, "catalog")
    first = catalog_store.catalog_upsert_ratings(spark, sf0001, root).agg(F.count("*"), F.sum(F.size("ratings"))).first()
    assert catalog_store.catalog_upsert_ratings(spark, sf0001, root).agg(F.count("*"), F.sum(F.size("ratings"))).first() == first
