"""ISBN-10 and ISBN-13 form and check-digit rules as Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit(isbn: Column, i: int) -> Column:
    """Numeric value of the 1-based character ``i``; 'X' or 'x' counts 10."""
    ch = F.substring(isbn, i, 1)
    return F.when(F.upper(ch) == "X", F.lit(10)).otherwise(ch.try_cast("int"))


def isbn_form(isbn) -> Column:
    """'isbn10' for nine ASCII digits then a digit, X or x; 'isbn13' for 13 ASCII digits; else 'other'."""
    isbn = F.col(isbn) if isinstance(isbn, str) else isbn
    return (
        F.when(isbn.rlike(r"^[0-9]{9}[0-9Xx]\z"), F.lit("isbn10"))
        .when(isbn.rlike(r"^[0-9]{13}\z"), F.lit("isbn13"))
        .otherwise(F.lit("other"))
    )


def isbn_valid(isbn) -> Column:
    """Whether the identifier's check digit is right for its form; 'other' is never valid.

    ISBN-10: sum of (11 - i) * d_i for i = 1..10 divisible by 11 (X = 10).
    ISBN-13: sum of d_i weighted 1, 3, 1, 3, ... divisible by 10.
    """
    isbn = F.col(isbn) if isinstance(isbn, str) else isbn
    form = isbn_form(isbn)
    ten = sum((F.lit(11 - i) * _digit(isbn, i) for i in range(1, 11)), F.lit(0))
    thirteen = sum(
        (F.lit(1 if i % 2 == 1 else 3) * F.substring(isbn, i, 1).try_cast("int") for i in range(1, 14)), F.lit(0)
    )
    return (
        F.when(form == "isbn10", (ten % 11) == 0)
        .when(form == "isbn13", (thirteen % 10) == 0)
        .otherwise(F.lit(False))
    )


def plain_isbn(isbn) -> Column:
    """The identifier without hyphens, white space and letter case; a valid ISBN-10 as the ISBN-13 of its book.

    The ISBN-13 is 978, the first nine digits and a check digit that makes the sum weighted
    1, 3, 1, 3, ... divisible by 10; the prefix adds 38 to that sum.
    """
    isbn = F.col(isbn) if isinstance(isbn, str) else isbn
    text = F.translate(F.regexp_replace(isbn, r"[-\s]", ""), ascii_lowercase, ascii_uppercase)
    weighted = sum((F.lit(3 if i % 2 == 1 else 1) * F.substring(text, i, 1).try_cast("int") for i in range(1, 10)), F.lit(38))
    check = F.pmod(-weighted, F.lit(10)).cast("string")
    ten = (isbn_form(text) == "isbn10") & isbn_valid(text)
    return F.when(ten, F.concat(F.lit("978"), F.substring(text, 1, 9), check)).otherwise(text)
