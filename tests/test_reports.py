"""Report jobs: stored results, written text outputs and the catalog kept current by merges."""

import decimal
import glob
import math
import os
import random
import struct

from pyspark.sql import functions as F

from lectern.functions.text import java_double_text
from lectern.plans import catalog_store, reports
from lectern.plans import reviews as review_plans
from lectern.plans import telemetry as telemetry_plans
from tests.compare import assert_same_rows, normalize


def java_double_text_value(v):
    """Reference layout in plain Python: shortest round-trip digits from repr, Java's layout."""
    if v is None:
        return "null"
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign, digits, exp = decimal.Decimal(repr(v)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    text = "".join(str(d) for d in digits)
    point = len(text) + exp
    prefix = "-" if sign else ""
    if 1e-3 <= abs(v) < 1e7:
        if point <= 0:
            return prefix + "0." + "0" * (-point) + text
        if point >= len(text):
            return prefix + text + "0" * (point - len(text)) + ".0"
        return prefix + text[:point] + "." + text[point:]
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{point - 1}"


def _text(path):
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def test_review_report_matches_sql_and_writes_lines(spark, sf001, duck_sf001, scratch):
    out = os.path.join(scratch, "review")
    result = reports.review_report(spark, sf001, out)
    assert_same_rows(result, duck_sf001, reports.REVIEW_REPORT_SQL)
    lines = _text(os.path.join(out, "report"))
    assert lines == [r.line for r in result.orderBy("ord").collect()]
    assert lines[0].startswith("reviews_1992_1998: ")
    stored = spark.read.parquet(os.path.join(out, "catalog"))
    assert stored.count() == review_plans.books(spark, sf001).count()


def test_energy_report_lines_and_series(spark, sf001, duck_sf001, scratch):
    out = os.path.join(scratch, "energy")
    result = reports.energy_correlation_report(spark, sf001, out)
    assert_same_rows(result, duck_sf001, telemetry_plans.ENERGY_CORRELATIONS_SQL)
    lines = _text(os.path.join(out, "report"))
    factors = [r.factor for r in result.orderBy("ord").collect()]
    assert [ln.split(": ")[0] for ln in lines] == factors
    for ln, r in zip(lines, result.orderBy("ord").collect()):
        assert math.isclose(float(ln.split(": ")[1]), r.r, rel_tol=1e-15)
    series_dirs = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "series", "series=*")))
    assert series_dirs == sorted(f"series={s}" for s in reports.SERIES)


def test_series_export_reads_back_exactly(spark, sf001, duck_sf001, scratch):
    result = {r.series: r.line for r in reports.telemetry_series_export(spark, sf001, os.path.join(scratch, "s")).collect()}
    head = duck_sf001.execute(
        "SELECT energy_rate, cpu_usage, screen_brightness, wifi_link_speed, wifi_signal_strength "
        "FROM telemetry ORDER BY line_no LIMIT 100"
    ).fetchall()
    for j, name in enumerate(reports.SERIES):
        parts = result[name].split(", ")
        assert [int(p) for p in parts[0::2]] == list(range(len(head)))
        for text, row in zip(parts[1::2], head):
            v = row[j]
            if v is None:
                assert text == "null"
            elif v == 0:
                assert text in ("0.0", "-0.0")
            else:
                assert float(text) == v
                assert ("E" in text) == (abs(v) < 1e-3 or abs(v) >= 1e7)


def test_double_text_layout(spark):
    fixed = [0.5, 0.0002, -1.0, 1e7, 1e23, 9999999.0, 0.001, 123456.789, 7.0e-4, 5e-324, 0.1 + 0.2, -0.0, 0.0, None]
    rng = random.Random(5)
    drawn = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(2000)]
    drawn += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(2000)]
    values = fixed + [v for v in drawn if not math.isnan(v)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(java_double_text(F.col("v")).alias("t")).collect()]
    assert got[:3] == ["0.5", "2.0E-4", "-1.0"]
    assert got[3:5] == ["1.0E7", "1.0E23"]
    assert got == [java_double_text_value(v) for v in values]


def test_three_way_report(spark, sf001, duck_sf001, scratch):
    out = os.path.join(scratch, "three")
    result = reports.three_way_correlation_report(spark, sf001, out)
    assert_same_rows(result, duck_sf001, telemetry_plans.THREE_WAY_CORRELATIONS_SQL)
    lines = _text(os.path.join(out, "report"))
    assert [ln.split(": ")[0] for ln in lines] == reports.THREE_WAY_COLUMNS


def test_run_all_reports_collects_every_report(spark, sf001, scratch):
    rows = reports.run_all_reports(spark, sf001, os.path.join(scratch, "all")).collect()
    counts = {}
    for r in rows:
        counts[r.report] = counts.get(r.report, 0) + 1
    assert counts == {"reviews": 2, "energy": 4, "three_way": 6}


def test_catalog_upsert_equals_full_build_and_is_idempotent(spark, odd, duck_odd, scratch):
    root = os.path.join(scratch, "store")
    merged = catalog_store.catalog_upsert_ratings(spark, odd, root)
    assert_same_rows(merged, duck_odd, review_plans.CATALOG_SQL)
    before = sorted(normalize(r) for r in merged.collect())
    books = review_plans.books(spark, odd)
    readers = review_plans.readers(spark, odd)
    ratings = review_plans.ratings(spark, odd)
    assert not catalog_store.merge_ratings(spark, root, books, readers, ratings.limit(5), 2)
    after = sorted(normalize(r) for r in catalog_store.read_catalog(spark, root).collect())
    assert before == after


def test_unbounded_series_export_round_trips(spark, odd, duck_odd, scratch):
    stored = reports.export_indexed_series(telemetry_plans.telemetry(spark, odd), scratch, n=None)
    got = {(r.series, r.idx): r.value for r in stored.collect()}
    rows = duck_odd.execute(f"SELECT {', '.join(reports.SERIES)} FROM telemetry ORDER BY line_no").fetchall()
    assert len(got) == len(rows) * len(reports.SERIES)
    for i, row in enumerate(rows):
        for j, name in enumerate(reports.SERIES):
            assert normalize(got[(name, i)]) == normalize(row[j])
