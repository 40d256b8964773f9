"""Reading review files and telemetry logs from text files into raw lines.

The parsers in :mod:`lectern.sources.delimited` work on ``(line_id, source, line)`` rows, so a
folder of files and a stored table of raw lines go through exactly the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.delimited import BOOKS, RATINGS, TELEMETRY, USERS, parse_source


ENCODINGS = ["UTF-8", "ISO-8859-1", "US-ASCII", "windows-1252", "UTF-16", "UTF-16LE", "UTF-16BE"]
#: Bytes that windows-1252 uses for other characters than ISO-8859-1, and these characters.
WINDOWS_BYTES = {b: bytes([b]).decode("cp1252", "ignore") for b in range(0x80, 0xA0)}


def _text_lines(spark: SparkSession, path: str, encoding: str) -> tuple[DataFrame, Column]:
    """The lines of the file(s) and the column that holds their text."""
    raw, name = F.col("value").cast("binary"), encoding.upper()
    if name.startswith("UTF-16"):
        reader = spark.read.option("encoding", "UTF-16LE").option("lineSep", "\n")
        if name == "UTF-16":  # the first two bytes tell the order
            start = reader.text(path).select(F.hex(F.substring(raw, 1, 2))).first()
            name = "UTF-16BE" if start and start[0] == "FEFF" else "UTF-16LE"
        lines = reader.option("encoding", name).text(path)
        return lines, F.regexp_replace(F.decode(raw, name), "^\ufeff|\r$", "")
    lines = spark.read.text(path)
    if name == "UTF-8":
        return lines, F.col("value")
    if name == "WINDOWS-1252":
        other = {chr(b): c for b, c in WINDOWS_BYTES.items() if c}
        return lines, F.translate(F.decode(raw, "ISO-8859-1"), "".join(other), "".join(other.values()))
    return lines, F.decode(raw, name)


def read_raw_lines(spark: SparkSession, path: str, source: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of the text file(s) at ``path`` as ``(line_id, source, line)`` without headers.

    ``encoding`` is one of :data:`ENCODINGS`; UTF-16 without a byte order mark is read as UTF-16LE. ``line_id``
    increases with the position of a line in its file. In review sources, every line equal to the first line of its own file is dropped,
    so several files with headers can be read together.
    """
    if encoding.upper() not in map(str.upper, ENCODINGS):
        raise ValueError(f"encoding must be one of {', '.join(ENCODINGS)}, not {encoding}")
    lines, text = _text_lines(spark, path, encoding)
    lines = lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("_file"),
        text.alias("line"),
    )
    if source == TELEMETRY:
        return lines.select("line_id", F.lit(source).alias("source"), "line")
    first_ids = lines.groupBy("_file").agg(F.min("line_id").alias("line_id"))
    headers = lines.join(first_ids, ["_file", "line_id"], "inner").select("_file", F.col("line").alias("_header"))
    return (
        lines.join(headers, "_file", "inner")
        .filter(F.col("line") != F.col("_header"))
        .select("line_id", F.lit(source).alias("source"), "line")
    )


def _scan_file(spark: SparkSession, path: str, source: str, encoding: str) -> DataFrame:
    raw = read_raw_lines(spark, path, source, encoding)
    # Headers are already gone per file; the first remaining line is data, so skip the source-level test.
    return parse_source(raw, source).filter(F.col("reason").isNull()).drop("line", "reason")


def read_users(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed readers (line_id, user_id, location, age) from users file(s)."""
    return _scan_file(spark, path, USERS, encoding)


def read_books(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed books (line_id, isbn, title, author, year, publisher) from books file(s); extra fields ignored."""
    return _scan_file(spark, path, BOOKS, encoding)


def read_ratings(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed ratings (line_id, user_id, isbn, rating) from ratings file(s)."""
    return _scan_file(spark, path, RATINGS, encoding)


def read_telemetry(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed telemetry lines (line_id and the 14 fields) from headerless log file(s)."""
    return _scan_file(spark, path, TELEMETRY, encoding)


__all__ = ["read_raw_lines", "read_users", "read_books", "read_ratings", "read_telemetry"]
