"""Per-reader, per-book and per-rating profiles of the review tables, and their data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.isbn import isbn_form, isbn_valid, plain_isbn
from lectern.functions.text import nfc, spelling_key
from lectern.operators.ordering import spread
from lectern.operators.reviews import known_age, ratings_of_known_books


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def explicit(rating: Column) -> Column:
    """An explicit rating is a score from 1 to 10; 0 is an implicit one."""
    return rating.between(1, 10)


def fill_missing_age(readers: DataFrame) -> DataFrame:
    """Readers with an unknown (NULL) age reported as -1; other ages unchanged."""
    return readers.select("user_id", "location", F.coalesce(F.col("age"), F.lit(-1)).alias("age"))


def readers_without_ratings(readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Readers whose user_id appears in no ratings row (left-anti join)."""
    return readers.select("user_id", "location", "age").join(ratings.select("user_id"), "user_id", "left_anti")


def books_without_ratings(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Books whose isbn appears in no ratings row, compared as exact text (left-anti join)."""
    return books.select("isbn", "title", "author", "year").join(ratings.select("isbn"), "isbn", "left_anti")


def orphan_ratings(readers: DataFrame, books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows whose reader or book is unknown, flagged by which lookup failed."""
    known_readers = readers.select("user_id", F.lit(True).alias("_reader"))
    known_books = books.select("isbn", F.lit(True).alias("_book"))
    flagged = (
        ratings.select("user_id", "isbn", "rating", "rated_at")
        .join(known_readers, "user_id", "left")
        .join(known_books, "isbn", "left")
    )
    return flagged.filter(F.col("_reader").isNull() | F.col("_book").isNull()).select(
        "user_id",
        "isbn",
        "rating",
        "rated_at",
        F.col("_reader").isNull().alias("unknown_reader"),
        F.col("_book").isNull().alias("unknown_book"),
    )


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, isbn) pairs rated more than once, with exact repeats and the spread of scores.

    Identical rows are first combined (NULL rated_at equal to NULL), so the second grouping sees at
    most one row per distinct full row. A large table is dealt by pair to tasks of bounded size first,
    which both groupings then keep to.
    """
    dealt = spread(ratings.select("user_id", "isbn", "rating", "rated_at"), "user_id", "isbn")
    distinct_rows = dealt.groupBy("user_id", "isbn", "rating", "rated_at").agg(F.count(F.lit(1)).alias("_n"))
    per_pair = distinct_rows.groupBy("user_id", "isbn").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("rating").alias("n_scores"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return per_pair.filter(F.col("n_rows") > 1).select(
        "user_id",
        "isbn",
        "n_rows",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("n_exact_repeats"),
        "n_scores",
        "min_rating",
        "max_rating",
    )


# (rated_at, rating) packed into one decimal whose order is the order of the pair: the time in
# microseconds (NULL as the smallest long, so it loses to any time) times 2^33, plus the rating
# shifted to be non-negative. Unlike a struct, a decimal is a fixed-size aggregation buffer, so
# the maximum runs as a partial hash aggregate instead of sorting every rating.
_SHIFT = 1 << 33
_RATING_OFFSET = 1 << 31
_NO_TIME = -(1 << 63)


def latest_key(rated_at: Column, rating: Column) -> Column:
    """Sortable key of (rated_at, rating): later time wins, NULL time loses, then higher rating."""
    micros = F.coalesce(F.unix_micros(rated_at), F.lit(_NO_TIME)).cast("decimal(38,0)")
    return micros * F.lit(_SHIFT).cast("decimal(38,0)") + (rating.cast("bigint") + F.lit(_RATING_OFFSET)).cast("decimal(38,0)")


def latest_rating(key: Column) -> Column:
    return (F.pmod(key, F.lit(_SHIFT).cast("decimal(38,0)")) - F.lit(_RATING_OFFSET)).cast("int")


def latest_time(key: Column) -> Column:
    micros = F.floor(key / F.lit(_SHIFT).cast("decimal(38,0)")).cast("bigint")
    return F.when(micros != F.lit(_NO_TIME), F.timestamp_micros(micros))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The latest score per (user_id, isbn): greatest rated_at, NULL losing, ties to the higher score."""
    return (
        ratings.groupBy("user_id", "isbn")
        .agg(F.max(latest_key(F.col("rated_at"), F.col("rating"))).alias("_k"), F.count(F.lit(1)).alias("n_rows"))
        .select("user_id", "isbn", latest_rating(F.col("_k")).alias("rating"), latest_time(F.col("_k")).alias("rated_at"), "n_rows")
    )


def rating_score_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value and their share of all rows (the total is a scalar subquery)."""
    total = ratings.agg(F.count(F.lit(1)).alias("total")).scalar()
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings")).select(
        "rating", "n_ratings", (F.col("n_ratings") / total).alias("share")
    )


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, independent of the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")), "month")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def reviews_per_month(ratings: DataFrame) -> DataFrame:
    """Ratings, explicit ratings and distinct readers per UTC month of rated_at (NULL its own row)."""
    return ratings.groupBy(utc_month(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.when(explicit(F.col("rating")), 1)).alias("n_explicit"),
        F.count_distinct("user_id").alias("n_readers"),
    )


def reader_activity(ratings: DataFrame) -> DataFrame:
    """Per user_id: ratings, distinct books, first and last non-NULL rating time.

    Ratings are combined per (reader, book) first, so the distinct-book count is a plain count
    of the second grouping and a reader who rates far more than others is pre-aggregated.
    """
    pairs = ratings.groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("_n"), F.min("rated_at").alias("_first"), F.max("rated_at").alias("_last")
    )
    return pairs.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_books"),
        F.min("_first").alias("first_rated_at"),
        F.max("_last").alias("last_rated_at"),
    )


def reviews_per_day(ratings: DataFrame) -> DataFrame:
    """Ratings and explicit ratings per UTC day of rated_at; rows without a time are left out."""
    return (
        ratings.filter(F.col("rated_at").isNotNull())
        .groupBy(utc_day(F.col("rated_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count(F.when(explicit(F.col("rating")), 1)).alias("n_explicit"))
    )


def _per_key_and_partner(ratings: DataFrame, key: str, partner: str) -> DataFrame:
    """First stage of a two-level aggregate: counts and explicit score sums per (key, partner)."""
    return ratings.groupBy(key, partner).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(explicit(F.col("rating")), 1)).alias("_ne"),
        F.sum(F.when(explicit(F.col("rating")), F.col("rating").cast("bigint"))).alias("_se"),
    )


def _per_key(stage: DataFrame, key: str, n_partners: str) -> DataFrame:
    return stage.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).alias(n_partners),
        F.sum("_ne").cast("bigint").alias("n_explicit"),
        F.sum("_se").alias("_se"),
    )


def reader_rating_stats(readers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per reader: ratings given, distinct books rated, explicit ratings and their mean score.

    Ratings are pre-aggregated per (reader, book) and then per reader before the join, so a
    reader who rates far more than others reaches the join as one row.
    """
    per_reader = _per_key(_per_key_and_partner(ratings, "user_id", "isbn"), "user_id", "n_books")
    return readers.select("user_id").join(per_reader, "user_id", "left").select(
        "user_id",
        F.coalesce("n_ratings", _zero()).alias("n_ratings"),
        F.coalesce("n_books", _zero()).alias("n_books"),
        F.coalesce("n_explicit", _zero()).alias("n_explicit"),
        F.try_divide(F.col("_se").cast("double"), F.col("n_explicit")).alias("mean_explicit"),
    )


def book_rating_stats(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per book: ratings, explicit and implicit counts, mean explicit score and distinct raters."""
    per_book = _per_key(_per_key_and_partner(ratings, "isbn", "user_id"), "isbn", "n_raters")
    return books.select("isbn").join(per_book, "isbn", "left").select(
        "isbn",
        F.coalesce("n_ratings", _zero()).alias("n_ratings"),
        F.coalesce("n_explicit", _zero()).alias("n_explicit"),
        F.try_divide(F.col("_se").cast("double"), F.col("n_explicit")).alias("mean_explicit"),
        F.coalesce("n_raters", _zero()).alias("n_raters"),
    )


def author_rating_stats(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per author (exact text, NULL left out): books, ratings received, explicit count and mean."""
    per_book = ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(explicit(F.col("rating")), 1)).alias("_ne"),
        F.sum(F.when(explicit(F.col("rating")), F.col("rating").cast("bigint"))).alias("_se"),
    )
    authored = books.filter(F.col("author").isNotNull()).select("isbn", "author")
    return (
        authored.join(per_book, "isbn", "left")
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("n_books"),
            F.coalesce(F.sum("_n"), _zero()).cast("bigint").alias("n_ratings"),
            F.coalesce(F.sum("_ne"), _zero()).cast("bigint").alias("n_explicit"),
            F.sum("_se").alias("_se"),
        )
        .select(
            "author",
            "n_books",
            "n_ratings",
            "n_explicit",
            F.try_divide(F.col("_se").cast("double"), F.col("n_explicit")).alias("mean_explicit"),
        )
    )


def publisher_author_list(books: DataFrame) -> DataFrame:
    """Per publisher, its distinct authors sorted by code point and joined with ', '."""
    authors = F.array_sort(F.collect_set("author"))
    return (
        books.filter(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(authors.alias("_a"))
        .select("publisher", F.size("_a").cast("bigint").alias("n_authors"), F.array_join("_a", ", ").alias("authors"))
    )


def isbn_check_digits(books: DataFrame) -> DataFrame:
    """Each book identifier classified as isbn10, isbn13 or other, with its check-digit validity."""
    return books.select("isbn", isbn_form("isbn").alias("form"), isbn_valid("isbn").alias("valid"))


def repair_rating_isbns(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Every rating with the book that its identifier means (book_isbn) and how it was found (match).

    'exact': a book has this very text. 'repaired': one book has the same plain form (see
    :func:`lectern.functions.isbn.plain_isbn`). 'ambiguous': several have. 'unknown': none has. Each
    distinct identifier is looked up once, so a much-rated book costs no more than another.
    """
    exact = books.select("isbn", F.lit(True).alias("_exact"))
    alike = books.groupBy(plain_isbn("isbn").alias("_plain")).agg(F.count(F.lit(1)).alias("_n"), F.min("isbn").alias("_book"))
    found = (
        ratings.select("isbn")
        .distinct()
        .join(exact, "isbn", "left")
        .withColumn("_plain", plain_isbn("isbn"))
        .join(alike, "_plain", "left")
        .select(
            "isbn",
            F.when(F.col("_exact"), F.col("isbn")).when(F.col("_n") == 1, F.col("_book")).alias("book_isbn"),
            F.when(F.col("_exact"), "exact").when(F.col("_n") == 1, "repaired").when(F.col("_n") > 1, "ambiguous").otherwise("unknown").alias("match"),
        )
    )
    columns = ["user_id", "isbn", "rating", "rated_at"]
    return ratings.select(*columns).join(found, "isbn", "left").select(*columns, "book_isbn", F.coalesce("match", F.lit("unknown")).alias("match"))


def isbn_case_twins(books: DataFrame) -> DataFrame:
    """Identifiers that collide once upper-cased: the shared value, how many, and the originals."""
    return (
        books.groupBy(F.upper("isbn").alias("isbn_upper"))
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("isbn")).alias("isbns"))
        .filter(F.col("n") >= 2)
    )


def author_name_variants(books: DataFrame) -> DataFrame:
    """Author spellings that share a spelling key (case, spacing and Unicode form ignored).

    Books are first reduced to one row per exact spelling, so the key's Python helper runs once
    per distinct author rather than once per book.
    """
    spellings = books.filter(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("_n"))
    return (
        spellings.withColumn("name_key", spelling_key("author"))
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("_n").cast("bigint").alias("n_books"),
            F.sort_array(F.collect_list("author")).alias("spellings"),
        )
        .filter(F.col("n_spellings") >= 2)
    )


def _reviews_per_reader(ratings: DataFrame, books: DataFrame) -> DataFrame:
    return ratings_of_known_books(ratings.select("user_id", "isbn"), books).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_reviews")
    )


def location_country_counts(readers: DataFrame, ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Readers and their reviews (ratings of known books) per country of their location.

    Readers are first counted per raw country text (trimmed and lower-cased in the JVM); the
    Unicode normalisation then runs once per distinct text, and a second small grouping merges
    texts that differ only in accent encoding.
    """
    per_reader = _reviews_per_reader(ratings, books)
    last = F.lower(F.regexp_replace(F.substring_index(F.col("location"), ",", -1), r"^\s+|\s+$", ""))
    per_text = (
        readers.select("user_id", last.alias("_text"))
        .join(per_reader, "user_id", "left")
        .groupBy("_text")
        .agg(F.count(F.lit(1)).alias("_readers"), F.coalesce(F.sum("_reviews"), _zero()).alias("_reviews"))
    )
    country = nfc(F.col("_text"))
    return (
        per_text.select(F.when(~country.isin("", "n/a"), country).alias("country"), "_readers", "_reviews")
        .groupBy("country")
        .agg(F.sum("_readers").cast("bigint").alias("n_readers"), F.sum("_reviews").cast("bigint").alias("n_reviews"))
    )


def age_band(age: Column) -> Column:
    """Ten-year band of a known age (floor(age / 10) * 10); NULL for NULL and -1."""
    return F.when(known_age(age), (F.floor(age / F.lit(10)) * 10).cast("int"))


def reader_age_profile(readers: DataFrame, ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Readers and their reviews per ten-year age band, unknown ages in the NULL band."""
    per_reader = _reviews_per_reader(ratings, books)
    return (
        readers.select("user_id", age_band(F.col("age")).alias("age_band"))
        .join(per_reader, "user_id", "left")
        .groupBy("age_band")
        .agg(F.count(F.lit(1)).alias("n_readers"), F.coalesce(F.sum("_reviews"), _zero()).cast("bigint").alias("n_reviews"))
    )
