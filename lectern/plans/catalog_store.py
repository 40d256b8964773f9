"""A stored catalog kept current by merging batches of ratings into it instead of rebuilding it.

Books and their reviews are stored apart, reviews as one row each, so a book with very many of them is spread over
many files and tasks. Lists of reviews are only made when the catalog is read. A merge adds a batch
of reviews (see :mod:`lectern.sources.batches`) and touches nothing else; a merge that was stopped can be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.operators import reviews as rv
from lectern.plans import reviews as review_tables
from lectern.schemas import REVIEW
from lectern.session import work_dir
from lectern.sources.batches import latest_summary, read_batches, read_partitions, write_batch

REVIEW_ROW = T.StructType([T.StructField("isbn", T.StringType()), *REVIEW.fields])
MERGED = T.StructType([T.StructField("merged_at", T.TimestampType())])


def create_catalog(spark: SparkSession, root: str, books: DataFrame) -> None:
    """Store a catalog of ``books`` without reviews at ``root``; one that was begun before is begun again."""
    write_batch(spark.createDataFrame([], REVIEW_ROW), f"{root}/reviews", 0)
    write_batch(spark.range(1).select(F.current_timestamp().alias("merged_at")), f"{root}/merged", 0)
    books.select("isbn", "title", "author", "year", "publisher").write.mode("overwrite").parquet(f"{root}/books")


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The stored reviews, one row each: isbn, user_id, location, age and rating."""
    return read_batches(spark, f"{root}/reviews", REVIEW_ROW)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog: every book with its list of reviews."""
    return rv.left_join_books_ratings(spark.read.parquet(f"{root}/books"), rv.collect_ratings(read_reviews(spark, root)))


def is_merged(spark: SparkSession, root: str, batch: int) -> bool:
    """Whether the batch was merged into the stored catalog."""
    return not read_partitions(spark, f"{root}/merged", MERGED).where(F.col("batch") == batch).isEmpty()


def merge_ratings(spark: SparkSession, root: str, books: DataFrame, readers: DataFrame, ratings: DataFrame, batch: int) -> bool:
    """Merge a batch of ratings, numbered from 1, into the stored catalog; False if that number was merged before.

    Only reviews count: ratings of a known book by a known reader.
    """
    if is_merged(spark, root, batch):
        return False
    known = rv.ratings_of_known_books(ratings.select("user_id", "isbn", "rating"), books)
    write_batch(rv.join_ratings_users(known, readers).select(*REVIEW_ROW.fieldNames()), f"{root}/reviews", batch)
    write_batch(spark.range(1).select(F.current_timestamp().alias("merged_at")), f"{root}/merged", batch)
    return True


SPLIT_AT = dt.datetime(2004, 1, 1, tzinfo=dt.timezone.utc)


def catalog_upsert_ratings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the catalog with the ratings from before 2004-01-01 UTC, then merge all others into it.

    A second run on the same ``root`` changes nothing. The second batch holds every other row, NULL rated_at included. Returns the
    stored catalog after the merge, which equals the catalog built from all ratings at once.
    """
    root = root or work_dir(spark, "catalog_store")
    books, readers, ratings = review_tables.books(spark, folder), review_tables.readers(spark, folder), review_tables.ratings(spark, folder)
    early = F.coalesce(F.col("rated_at") < F.lit(SPLIT_AT), F.lit(False))
    if not exists(spark, root):
        create_catalog(spark, root, books)
    merge_ratings(spark, root, books, readers, ratings.filter(early), 1)
    merge_ratings(spark, root, books, readers, ratings.filter(~early), 2)
    return read_catalog(spark, root)


def exists(spark: SparkSession, root: str) -> bool:
    """Whether a catalog is stored at ``root``. Its books are written last, so one whose creation was stopped isn't."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/books/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def erase_readers(spark: SparkSession, root: str, erased: DataFrame) -> None:
    """Remove all reviews by the readers in ``erased`` (user_id) from the stored catalog at ``root``.

    The other reviews are stored as a summary first; then every older file of reviews is overwritten by an empty one. An
    erasure that was stopped at any step can be run again and loses nothing. Books stay, with an empty
    list if no review is left. Unknown readers, and readers erased before, change nothing.
    """
    table = f"{root}/reviews"
    stored = read_partitions(spark, table, REVIEW_ROW)
    older = stored.select("version", "batch").distinct().collect()  # a row per batch
    batch, version = max([latest_summary(stored), *((part["batch"], part["version"]) for part in older)], default=(0, 0))
    left = read_reviews(spark, root).join(erased.select("user_id"), "user_id", "left_anti")
    write_batch(left.select(*REVIEW_ROW.fieldNames()), table, max(batch, 0), version + 1)
    for part in older:
        write_batch(spark.createDataFrame([], REVIEW_ROW), table, part["batch"], part["version"])


CATALOG_WITHOUT_CHILDREN_SQL = review_tables.CATALOG_SQL.replace(
    "JOIN readers u", "JOIN (SELECT * FROM readers WHERE age IS NULL OR age NOT BETWEEN 0 AND 12) u"
)


def catalog_without_children(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the catalog, then erase the readers aged 0 to 12 and all their reviews from it in place."""
    root = root or work_dir(spark, "catalog_erasure")
    books, readers = review_tables.books(spark, folder), review_tables.readers(spark, folder)
    create_catalog(spark, root, books)
    merge_ratings(spark, root, books, readers, review_tables.ratings(spark, folder), 1)
    erase_readers(spark, root, readers.filter(F.col("age").between(0, 12)))
    return read_catalog(spark, root)
