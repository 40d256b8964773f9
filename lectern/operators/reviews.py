"""Joins of ratings with their readers and books, the nested catalog, and rankings by reviewer age.

A *review* is a ratings row whose ``user_id`` equals a readers ``user_id`` and whose ``isbn``
equals a books ``isbn``, compared as exact text. Readers and books are unique on their keys, so
a review test is a left-semi join: it never multiplies rows and ships no payload columns.

Counting and ranking queries aggregate per ISBN *before* joining books, so a book that receives
a large share of all ratings becomes one partially aggregated row per task instead of a hot
join key. Broadcast versus sort-merge joins are left to adaptive query execution, which measures
each side at run time, and its skew-join handling splits a reader who rates far more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.arrays import array_drop_unknown, array_int_sum, array_pluck, floor_div
from lectern.schemas import REVIEW

REVIEW_FIELDS = [f.name for f in REVIEW.fields]


def known_age(age: Column) -> Column:
    """A reader's age is known when it is neither NULL nor the legacy -1."""
    return age.isNotNull() & (age != F.lit(-1))


def join_ratings_users(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Ratings joined with their reader's location and age (inner join on user_id).

    Ratings by unknown readers are dropped.
    """
    return ratings.select("user_id", "isbn", "rating").join(
        readers.select("user_id", "location", "age"), "user_id", "inner"
    )


def ratings_of_known_readers(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Ratings rows whose user_id is a reader (left-semi join, ratings columns only)."""
    return ratings.join(readers.select("user_id"), "user_id", "left_semi")


def ratings_of_known_books(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings rows whose isbn is a book (left-semi join, ratings columns only)."""
    return ratings.join(books.select("isbn"), "isbn", "left_semi")


def review_struct() -> Column:
    """One nested review: the rater's user_id, location and age, and the rating."""
    return F.struct(*[F.col(c) for c in REVIEW_FIELDS])


def key_ratings_by_isbn(joined: DataFrame) -> DataFrame:
    """Each joined rating as (isbn, review), the review holding the rater's attributes and score."""
    return joined.select("isbn", review_struct().alias("review"))


def collect_ratings(joined: DataFrame) -> DataFrame:
    """Gather joined ratings per isbn into a sorted list (user_id, location, age, rating).

    Repeats are kept; elements are ordered ascending field by field with NULLs first, so the
    list is deterministic. Columns: isbn, n, ratings.
    """
    return key_ratings_by_isbn(joined).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list("review")).alias("ratings"),
    )


def left_join_books_ratings(books: DataFrame, grouped: DataFrame) -> DataFrame:
    """Every book with its list of reviews from ``grouped`` (isbn, ratings); no reviews give ``[]``.

    Lists whose isbn matches no book are dropped. When ``grouped`` comes from a grouping by isbn
    it is already hash-partitioned by isbn, so only books are shuffled for this join.
    """
    empty = F.array().cast(T.ArrayType(REVIEW, False))
    return books.select("isbn", "title", "author", "year", "publisher").join(
        grouped.select("isbn", "ratings"), "isbn", "left"
    ).select("isbn", "title", "author", "year", "publisher", F.coalesce(F.col("ratings"), empty).alias("ratings"))


def build_catalog(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per book with all its reviews nested, unrated books holding an empty list."""
    return left_join_books_ratings(books, collect_ratings(join_ratings_users(ratings, readers)))


def catalog_without_reviews(books: DataFrame) -> DataFrame:
    """Every book with an empty review list: the starting point of an incrementally built catalog."""
    empty = F.array().cast(T.ArrayType(REVIEW, False))
    return books.select("isbn", "title", "author", "year", "publisher", empty.alias("ratings"))


def explode_ratings(catalog: DataFrame, *keep: str) -> DataFrame:
    """One row per nested review (user_id, location, age, rating) plus the ``keep`` book columns.

    Books without reviews give no row (the non-outer form of ``inline``).
    """
    return catalog.select(*keep, F.inline("ratings"))


def explode_catalog(catalog: DataFrame) -> DataFrame:
    """One row per nested review with the book's isbn and year; books without reviews give none."""
    return explode_ratings(catalog, "isbn", "year")


def filter_nonempty_array(df: DataFrame, column: str) -> DataFrame:
    """Rows whose array ``column`` holds at least one element."""
    return df.filter(F.size(column) > 0)


def reviewer_ages_per_book(catalog: DataFrame) -> DataFrame:
    """Per book, the sorted list of known reviewer ages; books with none are left out."""
    ages = F.sort_array(array_drop_unknown(array_pluck("ratings", "age")))
    return filter_nonempty_array(catalog.select("isbn", ages.alias("ages")), "ages")


def mean_reviewer_age_per_book(catalog: DataFrame) -> DataFrame:
    """Per book with a known reviewer age: n_known and the floor of the mean known age."""
    ages = array_drop_unknown(array_pluck("ratings", "age"))
    return (
        filter_nonempty_array(catalog.select("isbn", "author", ages.alias("_ages")), "_ages")
        .select(
            "isbn",
            "author",
            F.size("_ages").cast("bigint").alias("n_known"),
            floor_div(array_int_sum("_ages"), F.size("_ages")).alias("mean_age"),
        )
    )


def count_reviews_in_years(
    books: DataFrame, readers: DataFrame, ratings: DataFrame, start_year: int = 1992, end_year: int = 1998
) -> DataFrame:
    """Number of reviews of books published from ``start_year`` to ``end_year``, both included.

    The year filter reaches the books scan; the more selective book test runs first so the
    reader test sees fewer rows. Always one row, 0 when nothing matches.
    """
    in_range = filter_year_range(books, start_year, end_year)
    reviews = ratings_of_known_readers(ratings_of_known_books(ratings.select("user_id", "isbn"), in_range), readers)
    return count_rows(reviews, "n_reviews")


def filter_year_range(books: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Books published from ``start_year`` to ``end_year``, both included; the test reaches the scan."""
    return books.filter(F.col("year").between(start_year, end_year))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Exact row count as a one-row DataFrame (0, not NULL, for no rows)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_catalog_reviews_in_years(catalog: DataFrame, start_year: int = 1992, end_year: int = 1998) -> DataFrame:
    """The same count from a stored catalog: the total length of the nested lists in range."""
    return filter_year_range(catalog, start_year, end_year).agg(
        F.coalesce(F.sum(F.size("ratings")).cast("bigint"), F.lit(0).cast("bigint")).alias("n_reviews")
    )


def known_age_sums_per_book(ratings: DataFrame, readers: DataFrame) -> DataFrame:
    """Per isbn, the sum and number of ratings by readers of known age (isbn, age_sum, n_known)."""
    aged = readers.filter(known_age(F.col("age"))).select("user_id", "age")
    return (
        ratings.select("user_id", "isbn")
        .join(aged, "user_id", "inner")
        .groupBy("isbn")
        .agg(F.sum(F.col("age").cast("bigint")).alias("age_sum"), F.count(F.lit(1)).alias("n_known"))
    )


def reviews_with_year(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per review with its book's isbn and year, straight from the flat tables."""
    return join_ratings_users(ratings, readers).join(books.select("isbn", "year"), "isbn", "inner").select("isbn", "year", *REVIEW_FIELDS)


def known_ages_per_book(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per book with a reviewer of known age, the sorted list of these ages; nothing else is gathered."""
    aged = readers.filter(known_age(F.col("age"))).select("user_id", "age")
    reviews = ratings_of_known_books(ratings.select("user_id", "isbn"), books).join(aged, "user_id", "inner")
    return reviews.groupBy("isbn").agg(F.sort_array(F.collect_list("age")).alias("ages"))


def mean_known_age_per_book(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per book with a reviewer of known age: author, n_known and the floor of the mean known age."""
    return known_age_sums_per_book(ratings, readers).join(books.select("isbn", "author"), "isbn", "inner").select(
        "isbn", "author", "n_known", floor_div(F.col("age_sum"), F.col("n_known")).alias("mean_age")
    )


def review_shape(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """The row of :func:`catalog_shape` counted on the flat tables, one partial count per isbn and task."""
    per_book = (
        join_ratings_users(ratings, readers)
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(known_age(F.col("age"))).alias("n_known"))
    )
    return books.select("isbn").join(per_book, "isbn", "left").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_if(F.col("n").isNull()).alias("n_unrated"),
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("n_reviews"),
        F.count_if(F.col("n_known") == 0).alias("n_only_unknown_ages"),
    )


def top_books_by_reviewer_age(books: DataFrame, readers: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """The k books whose reviewers of known age have the highest truncated mean age.

    Order: mean_age descending, then isbn ascending. The limit is planned as a per-task top-k
    followed by a single merge of k rows per task.
    """
    ranked = mean_known_age_per_book(books, readers, ratings).drop("n_known")
    return ranked.orderBy(F.desc("mean_age"), F.asc("isbn")).limit(k)


def top_catalog_books_by_reviewer_age(catalog: DataFrame, k: int = 100) -> DataFrame:
    """The same ranking from a stored catalog, without any join: a scan and a top-k."""
    return mean_reviewer_age_per_book(catalog).select("isbn", "author", "mean_age").orderBy(
        F.desc("mean_age"), F.asc("isbn")
    ).limit(k)


def top_authors_by_reviewer_age(books: DataFrame, readers: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k authors whose reviewers of known age have the highest mean age, each review weighted once.

    Per-book sums and counts are combined per author, which weights every review equally.
    """
    per_book = known_age_sums_per_book(ratings, readers)
    authored = books.filter(F.col("author").isNotNull()).select("isbn", "author")
    return (
        per_book.join(authored, "isbn", "inner")
        .groupBy("author")
        .agg((F.sum("age_sum") / F.sum("n_known")).alias("mean_age"))
        .orderBy(F.desc("mean_age"), F.asc("author"))
        .limit(k)
    )


def median_age_per_author(books: DataFrame, readers: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median known reviewer age per author, from mergeable quantile sketches.

    ``percentile_approx`` returns a member of each author's ages whose rank is within
    ``n / accuracy`` of the middle; n_known is exact.
    """
    aged = readers.filter(known_age(F.col("age"))).select("user_id", "age")
    authored = books.filter(F.col("author").isNotNull()).select("isbn", "author")
    return (
        ratings.select("user_id", "isbn")
        .join(aged, "user_id", "inner")
        .join(authored, "isbn", "inner")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_known"),
            F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age"),
        )
    )


def reviews_per_publication_year(books: DataFrame, readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Reviews and distinct reviewed books per publication year (year 0 and NULL kept as groups)."""
    per_book = (
        ratings_of_known_readers(ratings.select("user_id", "isbn"), readers)
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_book.join(books.select("isbn", "year"), "isbn", "inner")
        .groupBy("year")
        .agg(F.sum("n").cast("bigint").alias("n_reviews"), F.count(F.lit(1)).alias("n_books"))
    )


def catalog_shape(catalog: DataFrame) -> DataFrame:
    """One row: books, unrated books, nested reviews, and reviewed books with no known reviewer age."""
    size = F.size("ratings")
    known = F.size(array_drop_unknown(F.col("ratings.age")))
    return catalog.agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count(F.when(size == 0, 1)).alias("n_unrated"),
        F.coalesce(F.sum(size).cast("bigint"), F.lit(0).cast("bigint")).alias("n_reviews"),
        F.count(F.when((size > 0) & (known == 0), 1)).alias("n_only_unknown_ages"),
    )
