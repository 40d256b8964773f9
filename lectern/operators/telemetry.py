"""Projections, range checks, profiles and samples of battery telemetry lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.stats import stddev_pop
from lectern.schemas import FACTORS, MEASURES, TARGET, TELEMETRY_COLUMNS

# Documented normal ranges of the measured values; bounds are inclusive unless noted.
VALID_RANGES = {
    "cpu_usage": lambda c: c.between(0, 1),
    "distance_traveled": lambda c: c >= 0,
    "screen_brightness": lambda c: c.between(0, 255) | (c == -1),
    "battery_voltage": lambda c: c.between(0, 5),
    "wifi_signal_strength": lambda c: (c > -100) & (c < 0),  # exclusive at both ends
    "battery_temperature": lambda c: c >= 0,
}

# "Unavailable" codes the logger writes in place of a reading.
UNAVAILABLE_CODES = {
    "screen_brightness": [-1.0],
    "wifi_link_speed": [-1.0],
    "wifi_signal_strength": [-200.0, -9999.0, -127.0],
}


def project_metrics(telemetry: DataFrame) -> DataFrame:
    """line_no and the five measures the correlation jobs use, unchanged."""
    return telemetry.select("line_no", TARGET, *FACTORS)


def in_range() -> Column:
    """True when every range-checked column holds a value within its documented range.

    A NULL in any checked column makes the row fail.
    """
    cond = None
    for name, rule in VALID_RANGES.items():
        c = F.col(name)
        term = c.isNotNull() & rule(c)
        cond = term if cond is None else cond & term
    return F.coalesce(cond, F.lit(False))


def filter_valid_telemetry(telemetry: DataFrame) -> DataFrame:
    """Rows whose values lie within the documented ranges; the range tests reach the Parquet scan."""
    return telemetry.filter(in_range()).select(*TELEMETRY_COLUMNS)


def sentinel_profile(telemetry: DataFrame) -> DataFrame:
    """Per measure: rows, NULLs, unavailable codes and out-of-range values, from one scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name in MEASURES:
        c = F.col(name)
        codes = UNAVAILABLE_CODES.get(name, [])
        rule = VALID_RANGES.get(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{name}__null"))
        aggs.append((F.count(F.when(c.isin(*codes), 1)) if codes else F.lit(0).cast("bigint")).alias(f"{name}__code"))
        aggs.append((F.count(F.when(c.isNotNull() & ~rule(c), 1)) if rule else F.lit(0).cast("bigint")).alias(f"{name}__invalid"))
    wide = telemetry.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("name"),
            F.col("n_rows"),
            F.col(f"{name}__null").alias("n_null"),
            F.col(f"{name}__code").alias("n_code"),
            F.col(f"{name}__invalid").alias("n_invalid"),
        )
        for name in MEASURES
    ]
    return wide.select(F.inline(F.array(*rows)))


def numeric_column_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count of non-NULL values, mean and population standard deviation per column, in one scan."""
    columns = columns or MEASURES
    aggs = []
    for name in columns:
        aggs += [
            F.count(name).alias(f"{name}__n"),
            F.avg(name).alias(f"{name}__mean"),
            stddev_pop(name).alias(f"{name}__sd"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("name"),
            F.col(f"{name}__n").alias("n"),
            F.col(f"{name}__mean").alias("mean"),
            F.col(f"{name}__sd").alias("stddev"),
        )
        for name in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def brightness_band(brightness: Column) -> Column:
    """'auto' for -1, the 32-wide band start for 0-255 ('0' .. '224'), 'invalid' otherwise, NULL for NULL."""
    return (
        F.when(brightness.isNull(), F.lit(None).cast("string"))
        .when(brightness == -1, F.lit("auto"))
        .when(brightness.between(0, 255), (F.floor(brightness / F.lit(32)) * 32).cast("bigint").cast("string"))
        .otherwise(F.lit("invalid"))
    )


def energy_by_brightness_band(telemetry: DataFrame) -> DataFrame:
    """Energy rate count, mean and population spread per screen brightness band."""
    return telemetry.groupBy(brightness_band(F.col("screen_brightness")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(TARGET).alias("n_energy"),
        F.avg(TARGET).alias("mean_energy"),
        stddev_pop(TARGET).alias("stddev_energy"),
    )


def energy_rollup_by_network_and_health(telemetry: DataFrame) -> DataFrame:
    """Energy statistics per (network_type, battery_health), per network_type, and overall.

    ``level`` is the number of grouped columns (2, 1, 0), read from ``grouping_id`` so a real
    NULL value is not confused with a subtotal.
    """
    gid = F.grouping_id("network_type", "battery_health")
    return (
        telemetry.rollup("network_type", "battery_health")
        .agg(
            gid.alias("_gid"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(TARGET).alias("n_energy"),
            F.avg(TARGET).alias("mean_energy"),
        )
        .select(
            F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int").alias("level"),
            "network_type",
            "battery_health",
            "n_rows",
            "n_energy",
            "mean_energy",
        )
    )


def telemetry_repeated_lines(telemetry: DataFrame) -> DataFrame:
    """Groups of two or more lines whose fourteen values are equal (NULL equal to NULL)."""
    values = [c for c in TELEMETRY_COLUMNS if c != "line_no"]
    return (
        telemetry.groupBy(*values)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
        .select("first_line_no", "n_lines", TARGET)
    )


def sample_rows(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the row's key and the seed, not on partitioning or task order,
    so reruns and recomputed tasks keep exactly the same rows.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.filter(u < F.lit(int(round(fraction * buckets))))


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``column`` (one row per p), each a member of the values.

    The rank of each value is within ``n / accuracy`` of ``p * n``; the sketch is mergeable, so
    this is one scan with partial aggregation.
    """
    qs = df.agg(F.percentile_approx(column, list(probabilities), accuracy).alias("_q"))
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probabilities)]
    return qs.select(F.inline(F.array(*rows)))


def categorical_effects(telemetry: DataFrame, settings: list[str], target: str = TARGET) -> DataFrame:
    """How much of the variation of ``target`` lies between the values of each setting (0 to 1).

    Rows with both present count. One aggregate per (setting, value) sees all rows; the sums between and
    within values come from these few groups. The effect is NULL without rows or without variation.
    Columns: setting, n, n_values, effect.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("setting"), F.col(s).cast("string").alias("value")) for s in settings])
    groups = (
        telemetry.filter(F.col(target).isNotNull())
        .select(F.col(target).alias("y"), F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("setting", "value")
        .agg(F.count("y").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("spread"), F.min("y").alias("low"), F.max("y").alias("high"))
    )
    setting = Window.partitionBy("setting")
    overall = F.sum(F.col("n") * F.col("mean")).over(setting) / F.sum("n").over(setting)
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2))
    within = F.sum(F.col("n") * F.col("spread"))
    effects = (
        groups.withColumn("overall", overall)
        .groupBy("setting")
        .agg(
            F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("n_values"),
            F.when(F.min("low") < F.max("high"), between / (between + within)).alias("effect"),
        )
    )
    names = telemetry.sparkSession.createDataFrame([(s,) for s in settings], "setting string")
    zero = F.lit(0).cast("bigint")
    return names.join(effects, "setting", "left").select(
        "setting", F.coalesce("n", zero).alias("n"), F.coalesce("n_values", zero).alias("n_values"), "effect"
    )
