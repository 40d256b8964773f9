"""Parsing of the semicolon-separated review files and the telemetry log, line by line, in the JVM.

Input is a DataFrame of raw lines ``(line_id, source, line)``. Review files (``users.csv``,
``books.csv``, ``ratings.csv``) separate fields with ';' outside double quotes; a quoted field
loses its outer quotes, and inside it ``\\"`` stands for one '"' while ';' is literal. The
telemetry log (``telemetry.txt``) has no quoting and splits on every ';'.

Every line gets a ``reason``: NULL when the line is valid for its source, else a short text.
Scans keep valid lines and a quarantine keeps the others with their line_id, so a bad line never
fails the job and never disappears silently. Header lines (equal to the first line of their
source) are dropped wherever they repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USERS = "users.csv"
BOOKS = "books.csv"
RATINGS = "ratings.csv"
TELEMETRY = "telemetry.txt"
CSV_SOURCES = [USERS, BOOKS, RATINGS]

# A quoted field: '"', then runs of characters other than '"' and '\' or backslash escapes, then
# '"'. Possessive quantifiers keep matching linear and free of deep recursion on long fields.
QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# One field preceded by its separator; the line is prefixed with ';' so every field has one.
FIELD = ";(" + QUOTED + r"(?=;|\z)|[^;]*)"
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"

TELEMETRY_NUMBERS = [
    "energy_rate",
    "battery_temperature",
    "battery_voltage",
    "cpu_usage",
    "distance_traveled",
    "screen_brightness",
    "wifi_link_speed",
    "wifi_signal_strength",
]
TELEMETRY_ORDER = [
    "energy_rate",
    "battery_health",
    "battery_temperature",
    "battery_voltage",
    "cpu_usage",
    "distance_traveled",
    "mobile_data_activity",
    "mobile_data_status",
    "mobile_network_type",
    "network_type",
    "roaming_enabled",
    "screen_brightness",
    "wifi_link_speed",
    "wifi_signal_strength",
]


def csv_tokens(line: Column) -> Column:
    """The raw fields of a review-file line (quotes still on), split on ';' outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), 1)


def is_quoted(token: Column) -> Column:
    return token.rlike("^" + QUOTED + r"\z")


def unquote(token: Column) -> Column:
    """Text of a quoted token: outer quotes removed and escaped quotes turned into '"'."""
    body = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    return F.regexp_replace(body, r'\\"', '"')


def field_value(token: Column) -> Column:
    """Value of one review-file field: unquoted text, NULL for a bare NULL, other bare text as is."""
    return F.when(is_quoted(token), unquote(token)).when(token == "NULL", F.lit(None)).otherwise(token)


def telemetry_tokens(line: Column) -> Column:
    return F.split(line, ";", -1)


def with_tokens(lines: DataFrame, tokens: Column, name: str = "_t") -> DataFrame:
    """Add the split fields of each line as column ``name``, computed once per line.

    The split is produced by a one-element ``explode``: filters on values derived from it (such
    as ``reason IS NULL``) then stay above the split instead of being pushed down with the
    split inlined once per field reference, which would re-run the regular expression many
    times per line.
    """
    return lines.select("*", F.explode(F.array(tokens)).alias(name))


def _tok(tokens: Column, i: int) -> Column:
    return F.try_element_at(tokens, F.lit(i + 1))


def _quoted_int(token: Column) -> Column:
    """The integer inside a quoted token, NULL unless it is digits (optional minus) that fit an int."""
    text = unquote(token)
    return F.when(is_quoted(token) & text.rlike(INTEGER), text.try_cast("int"))


def _first(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    out = None
    for ok, message in checks:
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)) if out is None else out.when(
            ~F.coalesce(ok, F.lit(False)), F.lit(message)
        )
    return out.otherwise(F.lit(None).cast("string"))


def users_reason(tokens: Column) -> Column:
    age = _tok(tokens, 2)
    return _first(
        (F.size(tokens) == 3, "users: expected 3 fields"),
        (is_quoted(_tok(tokens, 0)) & is_quoted(_tok(tokens, 1)), "users: id and location must be quoted"),
        ((age == "NULL") | _quoted_int(age).isNotNull(), "users: age must be NULL or a quoted integer"),
    )


def users_fields(tokens: Column) -> list[Column]:
    age = _tok(tokens, 2)
    return [
        unquote(_tok(tokens, 0)).alias("user_id"),
        unquote(_tok(tokens, 1)).alias("location"),
        F.when(age == "NULL", F.lit(None).cast("int")).otherwise(_quoted_int(age)).alias("age"),
    ]


def books_reason(tokens: Column) -> Column:
    quoted = None
    for i in range(5):
        q = is_quoted(_tok(tokens, i))
        quoted = q if quoted is None else quoted & q
    return _first(
        (F.size(tokens) >= 5, "books: expected at least 5 fields"),
        (quoted, "books: the first five fields must be quoted"),
        (_quoted_int(_tok(tokens, 3)).isNotNull(), "books: year must be an integer"),
    )


def books_fields(tokens: Column) -> list[Column]:
    return [
        unquote(_tok(tokens, 0)).alias("isbn"),
        unquote(_tok(tokens, 1)).alias("title"),
        unquote(_tok(tokens, 2)).alias("author"),
        _quoted_int(_tok(tokens, 3)).alias("year"),
        unquote(_tok(tokens, 4)).alias("publisher"),
    ]


def ratings_reason(tokens: Column) -> Column:
    return _first(
        (F.size(tokens) == 3, "ratings: expected 3 fields"),
        (is_quoted(_tok(tokens, 0)) & is_quoted(_tok(tokens, 1)) & is_quoted(_tok(tokens, 2)), "ratings: fields must be quoted"),
        (_quoted_int(_tok(tokens, 2)).isNotNull(), "ratings: rating must be an integer"),
    )


def ratings_fields(tokens: Column) -> list[Column]:
    return [
        unquote(_tok(tokens, 0)).alias("user_id"),
        unquote(_tok(tokens, 1)).alias("isbn"),
        _quoted_int(_tok(tokens, 2)).alias("rating"),
    ]


def telemetry_reason(tokens: Column) -> Column:
    numbers = None
    for name in TELEMETRY_NUMBERS:
        t = _tok(tokens, TELEMETRY_ORDER.index(name))
        ok = (t == "") | t.rlike(DECIMAL)
        numbers = ok if numbers is None else numbers & ok
    roaming = _tok(tokens, TELEMETRY_ORDER.index("roaming_enabled"))
    return _first(
        (F.size(tokens) == 14, "telemetry: expected 14 fields"),
        (numbers, "telemetry: a measure is not a number"),
        (roaming.rlike(DIGITS) & roaming.try_cast("int").isNotNull(), "telemetry: roaming_enabled must be digits"),
    )


def telemetry_fields(tokens: Column) -> list[Column]:
    out = []
    for i, name in enumerate(TELEMETRY_ORDER):
        t = _tok(tokens, i)
        if name in TELEMETRY_NUMBERS:
            out.append(F.when(t != "", t.try_cast("double")).alias(name))
        elif name == "roaming_enabled":
            out.append(t.try_cast("int").alias(name))
        else:
            out.append(t.alias(name))
    return out


def drop_header_rows(raw: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Remove every line equal to the first line (lowest line_id) of its review source.

    The first line ids come from a hash aggregate (one row per source) and pick the header texts
    out of the lines; both small tables are bounded by the number of sources, not by the data,
    so broadcasting them is safe. Lines of other sources pass unchanged.
    """
    sources = CSV_SOURCES if sources is None else sources
    first_ids = raw.filter(F.col("source").isin(*sources)).groupBy("source").agg(F.min("line_id").alias("line_id"))
    headers = raw.join(F.broadcast(first_ids), ["source", "line_id"], "inner").select("source", F.col("line").alias("_header"))
    return (
        raw.join(F.broadcast(headers), "source", "left")
        .filter(F.col("_header").isNull() | (F.col("line") != F.col("_header")))
        .select("line_id", "source", "line")
    )


_RULES = {
    USERS: (users_reason, users_fields, csv_tokens),
    BOOKS: (books_reason, books_fields, csv_tokens),
    RATINGS: (ratings_reason, ratings_fields, csv_tokens),
    TELEMETRY: (telemetry_reason, telemetry_fields, telemetry_tokens),
}


def parse_source(lines: DataFrame, source: str) -> DataFrame:
    """Lines of one source split into typed fields plus ``reason`` (NULL when valid).

    ``lines`` must already be free of header lines. Columns: line_id, line, reason, fields...
    """
    reason_of, fields_of, tokens_of = _RULES[source]
    split = with_tokens(lines.filter(F.col("source") == source).select("line_id", "line"), tokens_of(F.col("line")))
    return split.select("line_id", "line", reason_of(F.col("_t")).alias("reason"), *fields_of(F.col("_t")))


def scan_source(raw: DataFrame, source: str) -> DataFrame:
    """Valid lines of ``source`` as typed rows with their line_id (headers dropped)."""
    lines = drop_header_rows(raw.filter(F.col("source") == source)) if source in CSV_SOURCES else raw
    parsed = parse_source(lines, source)
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason")


def quarantine(raw: DataFrame, source: str) -> DataFrame:
    """Invalid lines of ``source`` with their line_id, text and reason."""
    lines = drop_header_rows(raw.filter(F.col("source") == source)) if source in CSV_SOURCES else raw
    return (
        parse_source(lines, source)
        .filter(F.col("reason").isNotNull())
        .select("line_id", F.lit(source).alias("source"), "line", "reason")
    )


def line_tokens(source: Column, line: Column) -> Column:
    """The raw fields of a line by the rules of its source."""
    return F.when(source == TELEMETRY, telemetry_tokens(line)).otherwise(csv_tokens(line))


def line_reason(source: Column, tokens: Column) -> Column:
    """Why a line is invalid for its source (NULL when valid), from its :func:`line_tokens`."""
    out = None
    for name, (reason_of, _, _) in _RULES.items():
        branch = reason_of(tokens)
        out = F.when(source == name, branch) if out is None else out.when(source == name, branch)
    return out.otherwise(F.lit("unknown source"))


def malformed_line_report(raw: DataFrame) -> DataFrame:
    """Every raw line that is neither a dropped header nor valid for its source, with a reason.

    One pass over all lines: each line is split once, then checked by its source's rules.
    """
    split = with_tokens(drop_header_rows(raw), line_tokens(F.col("source"), F.col("line")))
    return split.select("line_id", "source", "line", line_reason(F.col("source"), F.col("_t")).alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def parse_delimited_fields(raw: DataFrame) -> DataFrame:
    """Every raw line, headers included, as one row per field: line_id, field_no from 0, value.

    Review-file fields are unquoted (a bare NULL becomes NULL); telemetry lines split on every ';'.
    """
    is_log = F.col("source") == TELEMETRY
    values = F.when(is_log, telemetry_tokens(F.col("line"))).otherwise(
        F.transform(csv_tokens(F.col("line")), field_value)
    )
    return raw.select("line_id", F.posexplode(values).alias("field_no", "value")).select(
        "line_id", F.col("field_no").cast("int").alias("field_no"), "value"
    )
