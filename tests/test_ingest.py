"""Jobs that start from raw files, erasure from a stored catalog, exact medians and row numbers in many buckets."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F
from lectern.plans import catalog_store, ingest, reviews
from lectern.schemas import FACTORS

# Invented readers, books and ratings.
FILES = {
    "users": ['"id";"location";"age"', '"1";"köln, nrw, germany";"30"', '"2";"paris";NULL', '"id";"location";"age"', '"3";"rome"'],
    "books": ['"isbn";"title";"author";"year";"publisher"', '"a";"Über";"Noël";"1995";"P"', '"b";"Two";"B";"0";"P"'],
    "ratings": ['"id";"isbn";"score"', '"1";"a";"7"', '"2";"a";"0"', '"2";"a";"0"', '"9";"a";"5"', '"1";"zz";"5"', '"1";"b";"bad"'],
}


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1", "windows-1252", "UTF-16", "UTF-16LE", "UTF-16BE"])
def test_three_files_become_a_stored_catalog(spark, scratch, encoding):
    author = "Noël" if encoding == "ISO-8859-1" else "“Noël” Šā€"[: None if encoding.startswith("U") else -2]
    paths = {}
    for name, lines in FILES.items():
        paths[name] = os.path.join(scratch, f"{name}.csv")
        with open(paths[name], "w", encoding=encoding, newline="\r\n" if encoding == "UTF-16" else "\n") as file:
            file.write("\n".join(lines).replace("Noël", author) + "\n")
    out = os.path.join(scratch, "out")
    got = {r["isbn"]: r for r in ingest.review_files_to_catalog(spark, **paths, out=out, encoding=encoding).collect()}
    assert sorted(got) == ["a", "b"] and got["b"]["ratings"] == []
    assert (got["a"]["title"], got["a"]["author"], got["a"]["year"]) == ("Über", author, 1995)
    assert [tuple(r) for r in got["a"]["ratings"]] == [("1", "köln, nrw, germany", 30, 7), ("2", "paris", None, 0), ("2", "paris", None, 0)]
    assert spark.read.parquet(f"{out}/quarantine/users.csv").count() == 1
    assert spark.read.parquet(f"{out}/quarantine/ratings.csv").count() == 1


def test_unknown_encoding_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        ingest.review_files_to_catalog(spark, scratch, scratch, scratch, encoding="UTF-32")


def test_log_file_and_stored_lines_give_the_same_report(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/raw_lines.parquet").filter("source = 'telemetry.txt'")
    lines.select("line").repartition(3).write.text(f"{scratch}/log")
    stored = ingest.telemetry_lines_report(spark, sf0001, f"{scratch}/a").orderBy("ord").collect()
    read = ingest.telemetry_report(f"{scratch}/log", f"{scratch}/b", spark).orderBy("ord").collect()
    assert [r["ord"] for r in stored] == list(range(1, 11)) and [r["label"] for r in stored][:4] == FACTORS
    for a, b in zip(stored, read):
        assert a["label"] == b["label"] and a["value"] == pytest.approx(b["value"], rel=1e-9)
    assert len(spark.read.text(f"{scratch}/a/report").collect()) == 10


def stored_readers(spark, root):
    """Everyone with a review in any file of the stored catalog."""
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{root}/reviews") for f in names if f.endswith(".parquet")]
    return spark.read.parquet(*files).select("user_id").distinct()


def test_erasure_leaves_no_file_with_the_reviews(spark, sf0001, scratch):
    root = os.path.join(scratch, "catalog")
    before = catalog_store.catalog_without_children(spark, sf0001, root).count()
    gone = reviews.readers(spark, sf0001).filter("age between 0 and 12").select("user_id")
    assert gone.count() > 0 and stored_readers(spark, root).join(gone, "user_id").count() == 0
    catalog_store.erase_readers(spark, root, gone.union(spark.createDataFrame([("nobody",)], "user_id string")))
    assert catalog_store.read_catalog(spark, root).count() == before


def test_a_stopped_erasure_can_be_run_again(spark, sf0001, scratch, monkeypatch):
    root = os.path.join(scratch, "catalog")
    books, readers, ratings = (getattr(reviews, name)(spark, sf0001) for name in ("books", "readers", "ratings"))
    catalog_store.create_catalog(spark, root, books)
    for batch in (1, 2):
        assert catalog_store.merge_ratings(spark, root, books, readers, ratings.where(F.crc32("isbn") % 2 == batch - 1), batch)
    gone = readers.filter("age between 0 and 12").select("user_id")
    left = catalog_store.read_reviews(spark, root).join(gone, "user_id", "left_anti").count()
    write, calls = catalog_store.write_batch, []

    def stopping(*args):
        calls.append(args)
        if len(calls) > allowed:
            raise RuntimeError("stopped")
        write(*args)

    for allowed in (0, 1, 2):
        calls.clear()
        monkeypatch.setattr(catalog_store, "write_batch", stopping)
        with pytest.raises(RuntimeError):
            catalog_store.erase_readers(spark, root, gone)
        monkeypatch.undo()
        assert catalog_store.read_reviews(spark, root).join(gone, "user_id", "left_anti").count() == left
    catalog_store.erase_readers(spark, root, gone)
    assert catalog_store.read_reviews(spark, root).count() == left and stored_readers(spark, root).join(gone, "user_id").count() == 0
    assert not catalog_store.merge_ratings(spark, root, books, readers, ratings, 2)


def test_flat_queries_gather_no_lists(spark, sf0001):
    for query in (reviews.explode_catalog, reviews.mean_reviewer_age_per_book, reviews.catalog_shape):
        assert "collect_list" not in query(spark, sf0001)._jdf.queryExecution().toString()
