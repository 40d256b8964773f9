"""Streaming jobs over the ratings table.

Each micro-batch is reduced to one row per key and stored as a batch of its own (see
:mod:`lectern.sources.batches`); grouping these rows gives the current table. So no streaming state is kept, and a
micro-batch that is replayed after a failure replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators.catalog_quality import explicit, latest_key, latest_rating, latest_time, utc_day
from lectern.plans import catalog_store
from lectern.plans import reviews as review_tables
from lectern.session import work_dir
from lectern.sources.batches import add_batch, read_batches, write_batch
from lectern.streaming.sources import run_batches, table_stream


def _run(stream: DataFrame, out: str, reduce: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store what ``reduce`` makes of each micro-batch and return what ``combine`` makes of all of them."""
    spark, table = stream.sparkSession, f"{out}/result"
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in reduce(stream).schema])
    write_batch(spark.createDataFrame([], schema), table, -1)  # so that a stream without rows has a table too
    run_batches(stream, lambda batch, epoch: add_batch(reduce(batch), table, epoch, combine), f"{out}/checkpoint")
    return combine(read_batches(spark, table, schema))


def _counted(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def count(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ratings"), F.count(F.when(explicit(F.col("rating")), 1)).alias("n_explicit"))

    return count


def _summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.groupBy(*keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in ("n_ratings", "n_explicit")])


def streaming_review_counts(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-book rating counts kept current over a ratings stream (books is a fixed table)."""
    out = out or work_dir(spark, "stream_review_counts")
    books = review_tables.books(spark, folder).select("isbn")
    ratings = table_stream(spark, folder, "ratings", max_files_per_trigger).select("isbn", "rating")
    return _run(ratings, out, lambda batch: _counted("isbn")(batch).join(books, "isbn", "left_semi"), _summed("isbn"))


def streaming_reviews_per_day(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily rating counts by UTC day of rated_at from a ratings stream with late rows.

    A row counts in its own day however late it arrives. Rows without a time are stored under a day of
    NULL, see :func:`rows_without_time`.
    """
    out = out or work_dir(spark, "stream_reviews_per_day")
    ratings = table_stream(spark, folder, "ratings", max_files_per_trigger).select(utc_day(F.col("rated_at")).alias("day"), "rating")
    return _run(ratings, out, _counted("day"), _summed("day")).where("day is not null")


def rows_without_time(spark: SparkSession, out: str) -> DataFrame:
    """The count of ratings without a time seen by :func:`streaming_reviews_per_day`."""
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_ratings", T.LongType())])
    counts = read_batches(spark, f"{out}/result", schema).where("day is null")
    return counts.agg(F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_without_time"))


def _latest(ratings: DataFrame) -> DataFrame:
    """Per reader and book, the row with the greatest (rated_at, rating); NULL time loses."""
    newest = ratings.groupBy("user_id", "isbn").agg(F.max(latest_key(F.col("rated_at"), F.col("rating"))).alias("_k"))
    return newest.select("user_id", "isbn", latest_rating(F.col("_k")).alias("rating"), latest_time(F.col("_k")).alias("rated_at"))


def streaming_latest_ratings(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest score per (user_id, isbn) over a ratings stream, whatever order the rows arrive in."""
    out = out or work_dir(spark, "stream_latest_ratings")
    ratings = table_stream(spark, folder, "ratings", max_files_per_trigger).select("user_id", "isbn", "rating", "rated_at")
    return _run(ratings, out, _latest, _latest)


def _books_read(ratings: DataFrame) -> DataFrame:
    times = [F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at")]
    return ratings.groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("n"), *times)


def _books_read_so_far(counts: DataFrame) -> DataFrame:
    times = [F.min("first_rated_at").alias("first_rated_at"), F.max("last_rated_at").alias("last_rated_at")]
    return counts.groupBy("user_id", "isbn").agg(F.sum("n").cast("bigint").alias("n"), *times)


def streaming_reader_activity(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per reader: ratings, distinct books, first and last rating time, over a ratings stream.

    The stored rows are per reader and book, so that books can be counted apart.
    """
    out = out or work_dir(spark, "stream_reader_activity")
    ratings = table_stream(spark, folder, "ratings", max_files_per_trigger).select("user_id", "isbn", "rated_at")
    return _run(ratings, out, _books_read, _books_read_so_far).groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_books"),
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    )


def streaming_catalog_refresh(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the nested catalog current while ratings arrive as a stream.

    The catalog starts as every book with no reviews; each micro-batch is merged into it by
    :func:`lectern.plans.catalog_store.merge_ratings` under its own number, so a replayed batch
    is skipped and the final catalog equals one built from the whole table.
    """
    out = out or work_dir(spark, "stream_catalog")
    books, readers = review_tables.books(spark, folder), review_tables.readers(spark, folder)
    root = f"{out}/catalog"
    if not catalog_store.exists(spark, root):
        catalog_store.create_catalog(spark, root, books)
    ratings = table_stream(spark, folder, "ratings", max_files_per_trigger).select("user_id", "isbn", "rating")
    run_batches(ratings, lambda batch, epoch: catalog_store.merge_ratings(spark, root, books, readers, batch, epoch + 1), f"{out}/checkpoint")
    return catalog_store.read_catalog(spark, root)


# Reference SQL of the final results, over the whole tables.
STREAMING_REVIEW_COUNTS_SQL = """
SELECT isbn, count(*) AS n_ratings, count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit
FROM ratings WHERE isbn IN (SELECT isbn FROM books) GROUP BY isbn
"""

STREAMING_REVIEWS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""

STREAMING_LATEST_RATINGS_SQL = """
SELECT user_id, isbn, arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings GROUP BY user_id, isbn
"""

STREAMING_READER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT isbn) AS n_books,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""
