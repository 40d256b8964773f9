"""Tables of numbered batches: repeated batches count once, and summaries stand for all before them."""

import os

import pytest
from pyspark.sql import functions as F

from lectern.sources.batches import add_batch, read_batches, write_batch

SCHEMA = "k string, n bigint"


def totals(rows):
    return rows.groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))


@pytest.mark.parametrize("every", [2, 3, 100])
def test_repeated_batches_count_once(spark, scratch, every):
    table = os.path.join(scratch, "counts")
    batches = [[("a", 1), ("b", 2)], [("a", 10)], [], [("c", 5), ("b", 1)], [("a", 100)]]
    for number, rows in enumerate(batches):
        for _ in range(1 + number % 2):  # every other batch is replayed
            add_batch(spark.createDataFrame(rows, SCHEMA), table, number, totals, every)
    stored = read_batches(spark, table, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(map(tuple, totals(stored).collect())) == [("a", 111), ("b", 3), ("c", 5)]


def test_a_later_version_replaces_a_summary(spark, scratch):
    table = os.path.join(scratch, "counts")
    for rows, batch, version in [([("a", 1)], 0, 0), ([("a", 2)], 1, 0), ([("a", 3)], 1, 1), ([("a", 4)], 1, 2), ([("a", 5)], 2, 0)]:
        write_batch(spark.createDataFrame(rows, SCHEMA), table, batch, version)
    stored = read_batches(spark, table, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(r["n"] for r in stored.collect()) == [4, 5]
