"""Text rules: spelling keys for names and places, and the decimal text of doubles.

Unicode NFC normalisation has no built-in Spark function, so it is a small Arrow-batched pandas
UDF; callers apply it after reducing the data to distinct values wherever possible.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python tasks; ship their code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def squeeze_spaces(col) -> Column:
    """Remove outer white space and reduce inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def spelling_key(col) -> Column:
    """Case-, spacing- and accent-encoding-insensitive key: squeezed, lower-cased, NFC."""
    return nfc(F.lower(squeeze_spaces(col)))


def _let(value: Column, body) -> Column:
    """``body(x)`` with ``x`` bound to ``value``, so ``value`` is computed once however often
    ``body`` refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _layout(chosen: Column, magnitude: Column, negative: Column) -> Column:
    """Java layout of a '%.Ne' text: plain decimal for 1e-3 <= |v| < 1e7, else d.dddE[-]n."""
    body = F.regexp_replace(chosen, "^-", "")
    exponent = F.substring_index(body, "e", -1).try_cast("int")
    stripped = F.regexp_replace(F.regexp_replace(F.substring_index(body, "e", 1), r"\.", ""), "0+$", "")

    def arrange(digits: Column) -> Column:
        point = exponent + 1  # digits before the decimal point
        n = F.length(digits)
        plain = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.lit(1000))))
        )
        scientific = F.concat(
            F.substring(digits, 1, 1),
            F.lit("."),
            F.when(n > 1, F.substring(digits, F.lit(2), F.lit(1000))).otherwise(F.lit("0")),
            F.lit("E"),
            exponent.cast("string"),
        )
        laid_out = F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)
        return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), laid_out)

    return _let(F.when(stripped == "", F.lit("0")).otherwise(stripped), arrange)


def java_double_text(col) -> Column:
    """Shortest decimal text that reads back to the same double, laid out as Java prints doubles.

    At least one fractional digit; scientific form ``d.dddE[-]n`` when ``|v| < 1e-3`` or
    ``|v| >= 1e7`` (``7.0E-4``, ``-1.0``, ``255.0``, ``1.0E7``); NULL is written ``null``.
    Runs in the JVM: the first of 1 to 17 significant digits whose text parses back to the same
    double gives the digits, which are then laid out by the rules above. Intermediate values are
    bound once, so the expression stays small for the optimizer and code generator.
    """
    v = _c(col).cast("double")
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), v),
    )
    chosen = F.element_at(F.filter(candidates, lambda t: t.try_cast("double") == v), 1)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == float("inf"), F.lit("Infinity"))
        .when(v == float("-inf"), F.lit("-Infinity"))
        .when(v == 0, v.cast("string"))
        .otherwise(_let(chosen, lambda c: _layout(c, F.abs(v), v < 0)))
    )
