"""Fixed schemas and column groups of the review and telemetry tables."""

from __future__ import annotations

from pyspark.sql import types as T

READERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

BOOKS = T.StructType(
    [
        T.StructField("isbn", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("publisher", T.StringType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

# One nested review inside a catalog row: the rater's attributes plus the score.
REVIEW = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

CATALOG = T.StructType(list(BOOKS.fields) + [T.StructField("ratings", T.ArrayType(REVIEW, False))])

# The fourteen fields of a telemetry log line, in file order.
TELEMETRY_FIELDS = T.StructType(
    [
        T.StructField("energy_rate", T.DoubleType()),
        T.StructField("battery_health", T.StringType()),
        T.StructField("battery_temperature", T.DoubleType()),
        T.StructField("battery_voltage", T.DoubleType()),
        T.StructField("cpu_usage", T.DoubleType()),
        T.StructField("distance_traveled", T.DoubleType()),
        T.StructField("mobile_data_activity", T.StringType()),
        T.StructField("mobile_data_status", T.StringType()),
        T.StructField("mobile_network_type", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("roaming_enabled", T.IntegerType()),
        T.StructField("screen_brightness", T.DoubleType()),
        T.StructField("wifi_link_speed", T.DoubleType()),
        T.StructField("wifi_signal_strength", T.DoubleType()),
    ]
)

TELEMETRY = T.StructType([T.StructField("line_no", T.LongType())] + list(TELEMETRY_FIELDS.fields))

TELEMETRY_COLUMNS = [f.name for f in TELEMETRY.fields]

# The eight numeric measures of a telemetry line.
MEASURES = [f.name for f in TELEMETRY_FIELDS.fields if isinstance(f.dataType, T.DoubleType)]

# The target of the correlation jobs and the four factors it is compared with, in report order.
TARGET = "energy_rate"
FACTORS = ["cpu_usage", "screen_brightness", "wifi_link_speed", "wifi_signal_strength"]
