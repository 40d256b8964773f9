"""Raw-line scans checked against a straightforward character-by-character parser in Python."""

import os
import re

import duckdb
import pytest

from lectern.plans import raw as plans
from tests.compare import close, normalize

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split_fields(line):
    """(quoted, value) per field: ';' outside quotes separates, backslash escapes inside quotes."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == "\\" and j + 1 < n:
                    j += 2
                    continue
                if line[j] == '"':
                    break
                j += 1
            if j < n and (j + 1 == n or line[j + 1] == ";"):
                out.append((True, line[i + 1 : j].replace('\\"', '"')))
                if j + 1 == n:
                    return out
                i = j + 2
                continue
        k = line.find(";", i)
        if k == -1:
            out.append((False, line[i:]))
            return out
        out.append((False, line[i:k]))
        i = k + 1


def as_int(text):
    if not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def parse_users(line):
    f = split_fields(line)
    if len(f) != 3 or not f[0][0] or not f[1][0]:
        return None
    if f[2] == (False, "NULL"):
        age = None
    elif f[2][0] and as_int(f[2][1]) is not None:
        age = as_int(f[2][1])
    else:
        return None
    return (f[0][1], f[1][1], age)


def parse_books(line):
    f = split_fields(line)
    if len(f) < 5 or not all(q for q, _ in f[:5]) or as_int(f[3][1]) is None:
        return None
    return (f[0][1], f[1][1], f[2][1], as_int(f[3][1]), f[4][1])


def parse_ratings(line):
    f = split_fields(line)
    if len(f) != 3 or not all(q for q, _ in f) or as_int(f[2][1]) is None:
        return None
    return (f[0][1], f[1][1], as_int(f[2][1]))


NUMERIC = {0, 2, 3, 4, 5, 11, 12, 13}


def parse_telemetry(line):
    f = line.split(";")
    if len(f) != 14:
        return None
    out = []
    for i, v in enumerate(f):
        if i in NUMERIC:
            if v == "":
                out.append(None)
            elif DEC.fullmatch(v):
                out.append(float(v))
            else:
                return None
        elif i == 10:
            if not re.fullmatch(r"[0-9]+", v) or int(v) >= 2**31:
                return None
            out.append(int(v))
        else:
            out.append(v)
    return tuple(out)


PARSERS = {"users.csv": parse_users, "books.csv": parse_books, "ratings.csv": parse_ratings, "telemetry.txt": parse_telemetry}


def expected(folder):
    rows = duckdb.sql(f"SELECT line_id, source, line FROM read_parquet('{os.path.join(folder, 'raw_lines.parquet')}') ORDER BY line_id").fetchall()
    headers = {}
    for lid, src, line in rows:
        if src in ("users.csv", "books.csv", "ratings.csv") and src not in headers:
            headers[src] = line
    valid = {s: [] for s in PARSERS}
    bad, n_headers = [], {s: 0 for s in PARSERS}
    for lid, src, line in rows:
        if headers.get(src) == line:
            n_headers[src] += 1
            continue
        parsed = PARSERS[src](line) if src in PARSERS else None
        if parsed is None:
            bad.append((lid, src, line))
        else:
            valid[src].append((lid,) + parsed)
    return valid, bad, n_headers, rows


SCANS = [
    ("users.csv", plans.scan_users),
    ("books.csv", plans.scan_books),
    ("ratings.csv", plans.scan_ratings),
    ("telemetry.txt", plans.scan_telemetry),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_scans_match_reference_parser(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    valid, _, _, _ = expected(folder)
    for source, scan in SCANS:
        got = sorted(normalize(r) for r in scan(spark, folder).collect())
        want = sorted(valid[source])
        assert len(got) == len(want), source
        assert all(close(g, w) for g, w in zip(got, want)), source


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_malformed_report_accounts_for_every_line(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    valid, bad, n_headers, rows = expected(folder)
    report = plans.malformed_line_report(spark, folder)
    got = sorted((r.line_id, r.source, r.line) for r in report.collect())
    assert got == sorted(bad)
    assert all(r.reason for r in report.collect())
    for source in PARSERS:
        total = sum(1 for _, s, _ in rows if s == source)
        assert len(valid[source]) + n_headers[source] + sum(1 for b in bad if b[1] == source) == total


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_delimited_fields_splits_like_reference(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    _, _, _, rows = expected(folder)
    want = []
    for lid, src, line in rows:
        if src == "telemetry.txt":
            fields = [v for v in line.split(";")]
        else:
            fields = [v if q else (None if v == "NULL" else v) for q, v in split_fields(line)]
        want += [(lid, i, v) for i, v in enumerate(fields)]
    got = [tuple(r) for r in plans.parse_delimited_fields(spark, folder).collect()]
    assert sorted(got, key=lambda t: (t[0], t[1])) == sorted(want, key=lambda t: (t[0], t[1]))


def test_awkward_lines(spark):
    # Hand-made lines covering escapes, ';' inside quotes, a quoted "NULL" and malformed fields.
    from lectern.sources import delimited as dl

    lines = [
        (1, "users.csv", '"user_id";"location";"age"'),
        (2, "users.csv", '"u1";"köln; germany";"31"'),
        (3, "users.csv", '"u2";"NULL";NULL'),
        (4, "users.csv", '"u3";"say \\"hi\\"; there";"-4"'),
        (5, "users.csv", '"u4";"x";"n/a"'),
        (6, "users.csv", '"user_id";"location";"age"'),
        (7, "users.csv", '"u5";"";"99999999999"'),
        (8, "users.csv", '"u6";"";"7"'),
        (9, "users.csv", "u7;plain;NULL"),
    ]
    raw = spark.createDataFrame(lines, "line_id bigint, source string, line string")
    got = {r.line_id: tuple(r)[1:] for r in dl.scan_source(raw, dl.USERS).collect()}
    assert got == {
        2: ("u1", "köln; germany", 31),
        3: ("u2", "NULL", None),
        4: ("u3", 'say "hi"; there', -4),
        8: ("u6", "", 7),
    }
    bad = {r.line_id for r in dl.quarantine(raw, dl.USERS).collect()}
    assert bad == {5, 7, 9}


def test_scan_job_stores_rows_and_quarantine(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    valid, bad, _, _ = expected(folder)
    out = os.path.join(scratch, "users")
    stored = plans.scan_users(spark, folder, out)
    assert stored.count() == len(valid["users.csv"])
    quarantined = {r.line_id for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantined == {lid for lid, src, _ in bad if src == "users.csv"}
