"""Small hand-made inputs with exact expected values: file reading, formulas and edge cases."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lectern.functions.arrays import array_int_mean
from lectern.functions.stats import covariance_pop, multiple_r, partial_r, pearson, semi_partial_r, stddev_pop
from lectern.operators import correlation as corr
from lectern.operators import reviews as rv
from lectern.sources import files

# Made-up review files for the test: a repeated header, ';' inside quotes, non-ASCII text, a
# missing age, an outlier, a zero score, an unknown user and book, a key differing only in case,
# an unrated book and both ends of the year range.
USERS = """"user_id";"location";"age"
"u1";"oslo, norway";"20"
"u2";"köln; germany";"31"
"u3";"lima, peru";NULL
"user_id";"location";"age"
"u4";"nowhere";"239"
"u5";"rome, italy";"40"
"""
BOOKS = """"isbn";"title";"author";"year";"publisher";"extra"
"001";"Alpha; a story";"Ann";"1992";"P1";"x"
"002";"Beta";"Ann";"1998";"P1";"x"
"003";"Gamma";"Bo";"1999";"P2";"x"
"004";"Delta";"Cy";"1995";"P2";"x"
"00X";"Epsilon";"Di";"1991";"P3";"x"
"""
RATINGS = """"user_id";"isbn";"rating"
"u1";"001";"5"
"u2";"001";"0"
"u3";"001";"7"
"u4";"002";"9"
"u2";"003";"8"
"u3";"00X";"6"
"u9";"001";"4"
"u1";"999";"3"
"u1";"00x";"2"
"""


@pytest.fixture()
def review_files(spark, scratch):
    paths = {}
    for name, text in (("users", USERS), ("books", BOOKS), ("ratings", RATINGS)):
        path = os.path.join(scratch, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name] = path
    users = files.read_users(spark, paths["users"]).drop("line_id")
    books = files.read_books(spark, paths["books"]).drop("line_id")
    ratings = files.read_ratings(spark, paths["ratings"]).drop("line_id")
    return users, books, ratings


def test_files_read_with_headers_dropped(review_files):
    users, books, ratings = review_files
    assert (users.count(), books.count(), ratings.count()) == (5, 5, 9)
    assert {tuple(r) for r in users.collect()} >= {("u2", "köln; germany", 31), ("u3", "lima, peru", None)}
    assert books.filter("isbn = '001'").first().title == "Alpha; a story"


def test_catalog_counts_and_rankings(review_files):
    users, books, ratings = review_files
    assert rv.join_ratings_users(ratings, users).count() == 8
    catalog = rv.build_catalog(books, users, ratings)
    sizes = {r.isbn: len(r.ratings) for r in catalog.collect()}
    assert sizes == {"001": 3, "002": 1, "003": 1, "004": 0, "00X": 1}
    assert rv.count_reviews_in_years(books, users, ratings).first().n_reviews == 4
    assert rv.count_reviews_in_years(books, users, ratings, 2050, 2060).first().n_reviews == 0
    top = [tuple(r) for r in rv.top_books_by_reviewer_age(books, users, ratings).collect()]
    assert top == [("002", "Ann", 239), ("003", "Bo", 31), ("001", "Ann", 25)]
    authors = [(r.author, round(r.mean_age, 6)) for r in rv.top_authors_by_reviewer_age(books, users, ratings).collect()]
    assert authors == [("Ann", 96.666667), ("Bo", 31.0)]
    assert [tuple(r) for r in rv.top_catalog_books_by_reviewer_age(catalog).collect()] == top


X = [56, 56, 65, 65, 50, 25, 87, 44, 35]
Y = [87, 91, 85, 91, 75, 28, 122, 66, 58]


def test_nine_pairs(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(X, Y)], "x double, y double")
    row = df.agg(
        F.avg("x"), F.avg("y"), stddev_pop("x"), stddev_pop("y"), covariance_pop("x", "y"), pearson("x", "y")
    ).first()
    want = [53.666667, 78.111111, 17.178798, 24.623586, 408.703704, 0.966194]
    assert [round(v, 6) for v in row] == want
    assert math.isclose(row[5], 0.9661943464912909, rel_tol=1e-12)


def test_six_triples_both_formula_sets(spark):
    rows = [(2.0, 1.0, 2.0), (3.0, 2.0, 1.0), (7.0, 3.0, 5.0), (6.0, 4.0, 3.0), (11.0, 5.0, 7.0), (10.0, 6.0, 4.0)]
    df = spark.createDataFrame(rows, "z double, x double, y double")
    got = corr.three_way_correlations(df, "z", "x", "y").first()
    assert [round(v, 6) for v in (got.multiple_r, got.partial_r, got.semi_partial_r)] == [0.99553, 0.981522, 0.484459]
    assert [round(v, 6) for v in (got.multiple_r_compat, got.partial_r_compat, got.semi_partial_r_compat)] == [
        1.276195,
        1.182548,
        0.43345,
    ]


def test_recorded_coefficients(spark):
    a, b, c = 0.002433415320945404, -0.017981212297007488, 0.004413504759179425
    row = spark.range(1).select(
        *[
            fn(F.lit(a), F.lit(b), F.lit(c), compat=compat).alias(f"{fn.__name__}_{compat}")
            for compat in (False, True)
            for fn in (multiple_r, partial_r, semi_partial_r)
        ]
    ).first()
    want = [0.018155940055856, 0.002513206283354, 0.002512799960559, 0.018195961609565, 0.002422706199917, 0.002422699026867]
    for g, w in zip(row, want):
        assert abs(g - w) < 1e-12


def test_pearson_edge_cases(spark):
    empty = spark.createDataFrame([], "x double, y double")
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    with_null = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 4.0), (100.0, None)], "x double, y double")
    for df in (empty, one, constant):
        assert df.agg(pearson("x", "y")).first()[0] is None
    assert round(with_null.agg(pearson("x", "y")).first()[0], 6) == 0.981981


def test_truncated_array_mean(spark):
    df = spark.createDataFrame([([4, 3],), ([],), (None,), ([None, 5],), ([-3, -4],)], "g array<int>")
    assert [r[0] for r in df.select(array_int_mean("g")).collect()] == [3, None, None, 5, -4]


def test_three_way_is_null_for_collinear_inputs(spark):
    # Made-up rows for the test: x and y are perfectly correlated, so 1 - c^2 is zero.
    rows = [(float(i % 5), float(i), 2.0 * i + 1) for i in range(10)]
    got = corr.three_way_correlations(spark.createDataFrame(rows, "z double, x double, y double"), "z", "x", "y").first()
    assert got.multiple_r is None and got.partial_r is None and got.semi_partial_r is None


def test_three_way_is_zero_for_uncorrelated_inputs(spark):
    # Made-up rows for the test: the corners of a cube.
    corners = spark.createDataFrame([(float(i & 1), float(i >> 1 & 1), float(i >> 2)) for i in range(8)], "z double, x double, y double")
    assert list(corr.three_way_correlations(corners, "z", "x", "y").drop("n").first()) == pytest.approx([0.0] * 6, abs=1e-12)
    strict = corr.three_way_correlations(corners, "z", "x", "y", compat=False, strict=True).first()
    assert strict.multiple_r is None and strict.partial_r == pytest.approx(0.0, abs=1e-12)
    # One constant column leaves two of the three correlations undefined.
    flat = corr.three_way_correlations(corners.withColumn("z", F.lit(1.0)), "z", "x", "y").drop("n").first()
    assert set(flat) == {None}


def test_each_factor_of_a_divisor_is_tested_alone(spark):
    near = math.sqrt(1 - 1e-7)
    got = spark.range(1).select(partial_r(F.lit(0.5), F.lit(near), F.lit(near)), partial_r(F.lit(0.5), F.lit(near), F.lit(near), strict=True)).first()
    assert math.isclose(got[0], (0.5 - near * near) / 1e-7, rel_tol=1e-6) and got[1] is None


def test_several_files_each_lose_their_header(spark, scratch):
    folder = os.path.join(scratch, "users_files")
    os.makedirs(folder)
    lines = USERS.strip().split("\n")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines[:3]) + "\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([lines[0]] + lines[3:]) + "\n")
    users = files.read_users(spark, folder)
    assert sorted(r.user_id for r in users.collect()) == ["u1", "u2", "u3", "u4", "u5"]


def test_telemetry_log_file(spark, scratch):
    # Made-up log lines: valid ones with integer, decimal and exponent numbers, an empty measure,
    # and invalid ones with a word for a number and a missing field.
    log = "\n".join(
        [
            "7.0E-4;Good;26.8;3.91;0.0237;0;none;disconnected;LTE;wifi;0;-1.0;72.0;-37.0",
            "0.004;Good;28.2;3.834;;0.0;none;connected;LTE;mobile;0;81;-1;-200",
            "n/a;Good;28.2;3.834;0.5;0.0;none;connected;LTE;mobile;0;81;-1;-200",
            "0.004;Good;28.2;3.834;0.5;0.0;none;connected;LTE;mobile;0;81;-1",
        ]
    )
    path = os.path.join(scratch, "telemetry.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(log + "\n")
    rows = files.read_telemetry(spark, path).orderBy("line_id").collect()
    assert len(rows) == 2
    assert rows[0].energy_rate == 7.0e-4 and rows[0].wifi_signal_strength == -37.0
    assert rows[1].cpu_usage is None and rows[1].roaming_enabled == 0
