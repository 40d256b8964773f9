"""Review queries over the readers, books and ratings tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import catalog_quality as cq
from lectern.operators import reviews as rv
from lectern.operators import sketches
from lectern.operators.history import score_so_far
from lectern.session import read_table, work_dir
from lectern.sources.sinks import write_table


def readers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readers").select("user_id", "location", "age")


def books(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "books").select("isbn", "title", "author", "year", "publisher")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings").select("user_id", "isbn", "rating", "rated_at")


def _three(spark, folder):
    return books(spark, folder), readers(spark, folder), ratings(spark, folder)


# ---------------------------------------------------------------------------------------------
CATALOG_SQL = """
WITH grouped AS (
  SELECT r.isbn,
         list({'user_id': r.user_id, 'location': u.location, 'age': u.age, 'rating': r.rating}
              ORDER BY r.user_id NULLS FIRST, u.location NULLS FIRST, u.age NULLS FIRST, r.rating NULLS FIRST) AS ratings
  FROM ratings r JOIN readers u ON r.user_id = u.user_id
  GROUP BY r.isbn)
SELECT b.isbn, b.title, b.author, b.year, b.publisher, COALESCE(g.ratings, []) AS ratings
FROM books b LEFT JOIN grouped g ON b.isbn = g.isbn
"""


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as a lazy DataFrame (not stored): one row per book with its reviews nested."""
    return rv.build_catalog(*_three(spark, folder))


def build_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the catalog, one row per book with its reviews and their reviewers' attributes
    nested and sorted, and store it as a table at ``out`` (a fresh shared folder by default).

    Returns the stored table, so reading the result does not rebuild the nested lists.
    """
    out = out or work_dir(spark, "catalog")
    write_table(catalog(spark, folder), out)
    return spark.read.parquet(out)


RATING_VERSUS_BOOK_SO_FAR_SQL = """
SELECT user_id, isbn, rating, rated_at,
       CASE WHEN rated_at IS NOT NULL THEN count(score) OVER earlier END AS n_before,
       CASE WHEN rated_at IS NOT NULL THEN avg(score) OVER earlier END AS mean_before
FROM (SELECT *, CASE WHEN rating BETWEEN 1 AND 10 THEN rating END AS score FROM ratings)
WINDOW earlier AS (PARTITION BY isbn, rated_at IS NULL ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_versus_book_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating beside the mean score that its book had just before it."""
    return score_so_far(ratings(spark, folder))


COUNT_REVIEWS_IN_YEARS_SQL = """
SELECT count(*) AS n_reviews
FROM ratings r
WHERE r.user_id IN (SELECT user_id FROM readers)
  AND r.isbn IN (SELECT isbn FROM books WHERE year BETWEEN 1992 AND 1998)
"""


def count_reviews_in_years(spark: SparkSession, folder: str, start_year: int = 1992, end_year: int = 1998) -> DataFrame:
    """Reviews of books published from start_year to end_year (1992-1998 by default)."""
    return rv.count_reviews_in_years(*_three(spark, folder), start_year=start_year, end_year=end_year)


TOP_BOOKS_BY_REVIEWER_AGE_SQL = """
SELECT b.isbn, b.author, CAST(floor(CAST(sum(u.age) AS DOUBLE) / count(*)) AS BIGINT) AS mean_age
FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
WHERE u.age IS NOT NULL AND u.age <> -1
GROUP BY b.isbn, b.author
ORDER BY mean_age DESC, b.isbn
LIMIT 100
"""


def top_books_by_reviewer_age(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k books with the highest truncated mean known reviewer age, with their authors."""
    return rv.top_books_by_reviewer_age(*_three(spark, folder), k=k)


TOP_AUTHORS_BY_REVIEWER_AGE_SQL = """
SELECT b.author, avg(u.age) AS mean_age
FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
WHERE u.age IS NOT NULL AND u.age <> -1 AND b.author IS NOT NULL
GROUP BY b.author
ORDER BY mean_age DESC, b.author
LIMIT 20
"""


def top_authors_by_reviewer_age(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k authors with the highest mean known reviewer age, each review weighted equally."""
    return rv.top_authors_by_reviewer_age(*_three(spark, folder), k=k)


COLLECT_RATINGS_SQL = """
SELECT r.isbn, count(*) AS n,
       list({'user_id': r.user_id, 'location': u.location, 'age': u.age, 'rating': r.rating}
            ORDER BY r.user_id NULLS FIRST, u.location NULLS FIRST, u.age NULLS FIRST, r.rating NULLS FIRST) AS ratings
FROM ratings r JOIN readers u ON r.user_id = u.user_id
GROUP BY r.isbn
"""


def collect_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per isbn (known book or not), the sorted list of its ratings by known readers."""
    return rv.collect_ratings(rv.join_ratings_users(ratings(spark, folder), readers(spark, folder)))


EXPLODE_CATALOG_SQL = """
SELECT r.isbn, b.year, r.user_id, u.location, u.age, r.rating
FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
"""


def explode_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog flattened back to one row per review."""
    return rv.reviews_with_year(*_three(spark, folder))


REVIEWER_AGES_PER_BOOK_SQL = """
SELECT r.isbn, list(u.age ORDER BY u.age) AS ages
FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
WHERE u.age IS NOT NULL AND u.age <> -1
GROUP BY r.isbn
"""


def reviewer_ages_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """From the catalog, each book's sorted list of known reviewer ages."""
    return rv.known_ages_per_book(*_three(spark, folder))


MEAN_REVIEWER_AGE_PER_BOOK_SQL = """
SELECT b.isbn, b.author, count(*) AS n_known,
       CAST(floor(CAST(sum(u.age) AS DOUBLE) / count(*)) AS BIGINT) AS mean_age
FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
WHERE u.age IS NOT NULL AND u.age <> -1
GROUP BY b.isbn, b.author
"""


def mean_reviewer_age_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """From the catalog, the truncated mean known reviewer age of every reviewed book."""
    return rv.mean_known_age_per_book(*_three(spark, folder))


REVIEWS_PER_PUBLICATION_YEAR_SQL = """
SELECT b.year, count(*) AS n_reviews, count(DISTINCT b.isbn) AS n_books
FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
GROUP BY b.year
"""


def reviews_per_publication_year(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and reviewed books per publication year."""
    return rv.reviews_per_publication_year(*_three(spark, folder))


def approx_median_age_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median known reviewer age per author, from mergeable quantile sketches."""
    return rv.median_age_per_author(*_three(spark, folder))


# ---------------------------------------------------------------------------------------------
FILL_MISSING_AGE_SQL = "SELECT user_id, location, COALESCE(age, -1) AS age FROM readers"


def fill_missing_age(spark: SparkSession, folder: str) -> DataFrame:
    """Readers with an unknown age reported as -1."""
    return cq.fill_missing_age(readers(spark, folder))


READERS_WITHOUT_RATINGS_SQL = """
SELECT user_id, location, age FROM readers
WHERE user_id NOT IN (SELECT user_id FROM ratings)
"""


def readers_without_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Readers who never rated anything."""
    return cq.readers_without_ratings(readers(spark, folder), ratings(spark, folder))


BOOKS_WITHOUT_RATINGS_SQL = """
SELECT isbn, title, author, year FROM books
WHERE isbn NOT IN (SELECT isbn FROM ratings)
"""


def books_without_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Books that no ratings row refers to."""
    return cq.books_without_ratings(books(spark, folder), ratings(spark, folder))


ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.isbn, r.rating, r.rated_at,
       r.user_id NOT IN (SELECT user_id FROM readers) AS unknown_reader,
       r.isbn NOT IN (SELECT isbn FROM books) AS unknown_book
FROM ratings r
WHERE r.user_id NOT IN (SELECT user_id FROM readers) OR r.isbn NOT IN (SELECT isbn FROM books)
"""


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that refer to an unknown reader or an unknown book."""
    return cq.orphan_ratings(readers(spark, folder), books(spark, folder), ratings(spark, folder))


DUPLICATE_RATINGS_SQL = """
WITH d AS (SELECT user_id, isbn, rating, rated_at, count(*) AS c FROM ratings GROUP BY ALL)
SELECT user_id, isbn, CAST(sum(c) AS BIGINT) AS n_rows, CAST(sum(c) - count(*) AS BIGINT) AS n_exact_repeats,
       count(DISTINCT rating) AS n_scores, min(rating) AS min_rating, max(rating) AS max_rating
FROM d GROUP BY user_id, isbn HAVING sum(c) > 1
"""


def duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Reader and book pairs rated more than once, with how their scores differ."""
    return cq.duplicate_ratings(ratings(spark, folder))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, isbn,
       arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating,
       max(rated_at) AS rated_at,
       count(*) AS n_rows
FROM ratings GROUP BY user_id, isbn
"""


def latest_rating_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The latest score per reader and book."""
    return cq.latest_rating_per_pair(ratings(spark, folder))


RATING_SCORE_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n_ratings, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def rating_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many ratings carry each score and their share of all rows."""
    return cq.rating_score_distribution(ratings(spark, folder))


REVIEWS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
       count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit,
       count(DISTINCT user_id) AS n_readers
FROM ratings GROUP BY 1
"""


def reviews_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, explicit ratings and distinct readers per UTC month of rating time."""
    return cq.reviews_per_month(ratings(spark, folder))


READER_RATING_STATS_SQL = """
SELECT u.user_id,
       count(r.user_id) AS n_ratings,
       count(DISTINCT r.isbn) AS n_books,
       count(*) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS n_explicit,
       avg(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS mean_explicit
FROM readers u LEFT JOIN ratings r ON r.user_id = u.user_id
GROUP BY u.user_id
"""


def reader_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reader: ratings given, books rated, explicit ratings and their mean score."""
    return cq.reader_rating_stats(readers(spark, folder), ratings(spark, folder))


BOOK_RATING_STATS_SQL = """
SELECT b.isbn,
       count(r.isbn) AS n_ratings,
       count(*) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS n_explicit,
       avg(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS mean_explicit,
       count(DISTINCT r.user_id) AS n_raters
FROM books b LEFT JOIN ratings r ON r.isbn = b.isbn
GROUP BY b.isbn
"""


def book_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per book: ratings, explicit ratings, mean explicit score and distinct raters."""
    return cq.book_rating_stats(books(spark, folder), ratings(spark, folder))


AUTHOR_RATING_STATS_SQL = """
WITH per_book AS (
  SELECT b.isbn, b.author, count(r.isbn) AS n,
         count(*) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS ne,
         sum(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 10) AS se
  FROM books b LEFT JOIN ratings r ON r.isbn = b.isbn
  WHERE b.author IS NOT NULL
  GROUP BY b.isbn, b.author)
SELECT author, count(*) AS n_books, CAST(sum(n) AS BIGINT) AS n_ratings, CAST(sum(ne) AS BIGINT) AS n_explicit,
       CAST(sum(se) AS DOUBLE) / NULLIF(sum(ne), 0) AS mean_explicit
FROM per_book GROUP BY author
"""


def author_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: books, ratings received, explicit ratings and their mean score."""
    return cq.author_rating_stats(books(spark, folder), ratings(spark, folder))


PUBLISHER_AUTHOR_LIST_SQL = """
SELECT publisher, count(DISTINCT author) AS n_authors,
       COALESCE(string_agg(DISTINCT author, ', ' ORDER BY author), '') AS authors
FROM books WHERE publisher IS NOT NULL GROUP BY publisher
"""


def publisher_author_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher, its distinct authors as one comma-separated text."""
    return cq.publisher_author_list(books(spark, folder))


ISBN_CHECK_DIGITS_SQL = """
WITH f AS (
  SELECT isbn,
         CASE WHEN regexp_full_match(isbn, '[0-9]{9}[0-9Xx]') THEN 'isbn10'
              WHEN regexp_full_match(isbn, '[0-9]{13}') THEN 'isbn13' ELSE 'other' END AS form
  FROM books)
SELECT isbn, form,
       CASE form
         WHEN 'isbn10' THEN (list_sum([ (11 - i) * CASE WHEN upper(isbn[i]) = 'X' THEN 10 ELSE CAST(isbn[i] AS INT) END
                                        FOR i IN range(1, 11)]) % 11) = 0
         WHEN 'isbn13' THEN (list_sum([ CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END * CAST(isbn[i] AS INT)
                                        FOR i IN range(1, 14)]) % 10) = 0
         ELSE false END AS valid
FROM f
"""


def isbn_check_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Each book identifier classified as a valid ISBN-10, a valid ISBN-13 or invalid."""
    return cq.isbn_check_digits(books(spark, folder))


REPAIR_RATING_ISBNS_SQL = r"""
WITH t AS (
  SELECT isbn, upper(regexp_replace(isbn, '[-\s]', '', 'g')) AS p
  FROM (SELECT isbn FROM books UNION SELECT isbn FROM ratings)),
f AS (
  SELECT isbn,
         CASE WHEN regexp_full_match(p, '[0-9]{9}[0-9X]')
               AND list_sum([(11 - i) * CASE WHEN p[i] = 'X' THEN 10 ELSE TRY_CAST(p[i] AS INT) END FOR i IN range(1, 11)]) % 11 = 0
              THEN '978' || p[1:9] || CAST((10 - (38 + list_sum(
                   [CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END * TRY_CAST(p[i] AS INT) FOR i IN range(1, 10)])) % 10) % 10 AS INT)
              ELSE p END AS plain
  FROM t),
b AS (SELECT plain, count(*) AS n, min(isbn) AS book FROM books JOIN f USING (isbn) GROUP BY plain)
SELECT r.user_id, r.isbn, r.rating, r.rated_at,
       CASE WHEN k.isbn IS NOT NULL THEN r.isbn WHEN b.n = 1 THEN b.book END AS book_isbn,
       CASE WHEN k.isbn IS NOT NULL THEN 'exact' WHEN b.n = 1 THEN 'repaired' WHEN b.n > 1 THEN 'ambiguous' ELSE 'unknown' END AS match
FROM ratings r JOIN f ON r.isbn = f.isbn LEFT JOIN b ON b.plain = f.plain LEFT JOIN books k ON k.isbn = r.isbn
"""


def repair_rating_isbns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ratings with the book that their identifier means, stored as a table at ``out``."""
    out = out or work_dir(spark, "repaired_ratings")
    write_table(cq.repair_rating_isbns(ratings(spark, folder), books(spark, folder)), out)
    return spark.read.parquet(out)


ISBN_CASE_TWINS_SQL = """
SELECT upper(isbn) AS isbn_upper, count(*) AS n, list(isbn ORDER BY isbn) AS isbns
FROM books GROUP BY upper(isbn) HAVING count(*) >= 2
"""


def isbn_case_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of book identifiers that differ only by letter case."""
    return cq.isbn_case_twins(books(spark, folder))


AUTHOR_NAME_VARIANTS_SQL = """
WITH k AS (
  SELECT author, nfc_normalize(lower(trim(regexp_replace(author, '\\s+', ' ', 'g')))) AS name_key
  FROM books WHERE author IS NOT NULL)
SELECT name_key, count(DISTINCT author) AS n_spellings, count(*) AS n_books,
       list(DISTINCT author ORDER BY author) AS spellings
FROM k GROUP BY name_key HAVING count(DISTINCT author) >= 2
"""


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Author spellings that collapse to one name once case and spacing are ignored."""
    return cq.author_name_variants(books(spark, folder))


LOCATION_COUNTRY_COUNTS_SQL = """
WITH rv AS (
  SELECT r.user_id, count(*) AS n FROM ratings r WHERE r.isbn IN (SELECT isbn FROM books) GROUP BY r.user_id),
c AS (
  SELECT u.user_id,
         nfc_normalize(lower(regexp_replace(string_split(u.location, ',')[-1], '^\\s+|\\s+$', '', 'g'))) AS c
  FROM readers u)
SELECT CASE WHEN c.c IN ('', 'n/a') THEN NULL ELSE c.c END AS country,
       count(*) AS n_readers, CAST(COALESCE(sum(rv.n), 0) AS BIGINT) AS n_reviews
FROM c LEFT JOIN rv ON c.user_id = rv.user_id
GROUP BY 1
"""


def location_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readers and reviews per country, the last comma-separated part of the location."""
    return cq.location_country_counts(readers(spark, folder), ratings(spark, folder), books(spark, folder))


READER_AGE_PROFILE_SQL = """
WITH rv AS (
  SELECT r.user_id, count(*) AS n FROM ratings r WHERE r.isbn IN (SELECT isbn FROM books) GROUP BY r.user_id)
SELECT CASE WHEN u.age IS NULL OR u.age = -1 THEN NULL ELSE CAST(floor(u.age / 10) * 10 AS INT) END AS age_band,
       count(*) AS n_readers, CAST(COALESCE(sum(rv.n), 0) AS BIGINT) AS n_reviews
FROM readers u LEFT JOIN rv ON u.user_id = rv.user_id
GROUP BY 1
"""


def reader_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readers and their reviews per ten-year age band."""
    return cq.reader_age_profile(readers(spark, folder), ratings(spark, folder), books(spark, folder))


def approx_distinct_readers_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ratings and approximate distinct raters per isbn."""
    out = sketches.approx_distinct_per_key(ratings(spark, folder), "isbn", "user_id")
    return out.withColumnRenamed("n_rows", "n_ratings").withColumnRenamed("approx_distinct", "approx_raters")


def approx_top_books(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Approximately the k most-rated isbns, without an exact count of every isbn."""
    return sketches.approx_top_keys(ratings(spark, folder), "isbn", k=k, epsilon=0.001)


# ---------------------------------------------------------------------------------------------
CATALOG_SHAPE_SQL = """
WITH per_book AS (
  SELECT b.isbn, count(r.user_id) AS n, count(r.user_id) FILTER (WHERE r.age IS NOT NULL AND r.age <> -1) AS n_known
  FROM books b LEFT JOIN (SELECT x.isbn, x.user_id, u.age FROM ratings x JOIN readers u ON x.user_id = u.user_id) r
    ON b.isbn = r.isbn
  GROUP BY b.isbn)
SELECT count(*) AS n_books, count(*) FILTER (WHERE n = 0) AS n_unrated, CAST(sum(n) AS BIGINT) AS n_reviews,
       count(*) FILTER (WHERE n > 0 AND n_known = 0) AS n_only_unknown_ages
FROM per_book
"""


def catalog_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Shape of the catalog in one row: books, unrated books, reviews, and books whose reviewers
    all have an unknown age (these drop out of the age rankings)."""
    return rv.review_shape(*_three(spark, folder))


READER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT isbn) AS n_books,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""


def reader_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user_id in ratings: ratings, distinct books, first and last rating time."""
    return cq.reader_activity(ratings(spark, folder))


REVIEWS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_ratings,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 10) AS n_explicit
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


def reviews_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and explicit ratings per UTC day of rating time (rows without a time left out)."""
    return cq.reviews_per_day(ratings(spark, folder))
