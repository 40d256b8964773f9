"""Streaming jobs: run over a source split into several files, stopped half-way, resumed, and with
a replayed batch; the final tables must equal the batch results over the whole tables."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from lectern.plans import reviews as review_plans
from lectern.streaming import ratings as sr
from lectern.streaming import telemetry as st
from tests.compare import assert_same_rows, duck_connection

PARTS = 4


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The sf0.01 tables, with ratings and telemetry rewritten as several files each."""
    base = tmp_path_factory.mktemp("split")
    staged = {}
    for name in ("ratings", "telemetry"):
        # Contiguous slices keep the rows in their arrival order, late rows included.
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        parts = base / f"{name}_parts"
        parts.mkdir()
        step = -(-table.num_rows // PARTS)
        staged[name] = []
        for i in range(PARTS):
            path = str(parts / f"part-{i:05d}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            staged[name].append(path)
    for name in ("books", "readers"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), base / f"{name}.parquet")
    return base, staged


def _source(base, staged, name, upto, tag):
    """A folder holding the first ``upto`` files of each split table (and the fixed tables)."""
    folder = base / f"src_{tag}"
    folder.mkdir(exist_ok=True)
    for fixed in ("books", "readers"):
        if not (folder / f"{fixed}.parquet").exists():
            shutil.copy(base / f"{fixed}.parquet", folder / f"{fixed}.parquet")
    for table, files in staged.items():
        target = folder / f"{table}.parquet"
        target.mkdir(exist_ok=True)
        for f in files[:upto]:
            if not (target / os.path.basename(f)).exists():
                shutil.copy(f, target / os.path.basename(f))
    return str(folder)


def _drop_last_commit(out, checkpoint="checkpoint"):
    commits = sorted(glob.glob(os.path.join(out, checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert commits, "no committed batch to replay"
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


JOBS = [
    ("review_counts", sr.streaming_review_counts, sr.STREAMING_REVIEW_COUNTS_SQL, "checkpoint"),
    ("reviews_per_day", sr.streaming_reviews_per_day, sr.STREAMING_REVIEWS_PER_DAY_SQL, "checkpoint"),
    ("latest_ratings", sr.streaming_latest_ratings, sr.STREAMING_LATEST_RATINGS_SQL, "checkpoint"),
    ("reader_activity", sr.streaming_reader_activity, sr.STREAMING_READER_ACTIVITY_SQL, "checkpoint"),
    ("catalog_refresh", sr.streaming_catalog_refresh, review_plans.CATALOG_SQL, "checkpoint"),
    ("energy_correlation", st.streaming_energy_correlation, st.STREAMING_ENERGY_CORRELATION_SQL, "checkpoint"),
    ("three_way", st.streaming_three_way_correlations, st.STREAMING_THREE_WAY_CORRELATIONS_SQL, "checkpoint"),
    ("validation", st.streaming_telemetry_validation, st.STREAMING_TELEMETRY_VALIDATION_SQL, "checkpoint_valid"),
]


@pytest.mark.parametrize("tag,job,sql,checkpoint", JOBS, ids=[j[0] for j in JOBS])
def test_stream_resumes_and_replays_to_batch_result(spark, sf001, split_tables, scratch, tag, job, sql, checkpoint):
    base, staged = split_tables
    folder = _source(base, staged, "ratings", 2, tag)
    out = os.path.join(scratch, tag)
    job(spark, folder, out, max_files_per_trigger=1)
    folder = _source(base, staged, "ratings", PARTS, tag)
    job(spark, folder, out, max_files_per_trigger=1)
    _drop_last_commit(out, checkpoint)
    result = job(spark, folder, out, max_files_per_trigger=1)
    assert_same_rows(result, duck_connection(sf001), sql, rel=1e-8)


def test_reviews_per_day_reports_rows_without_time(spark, odd, scratch):
    out = os.path.join(scratch, "days")
    sr.streaming_reviews_per_day(spark, odd, out)
    (n,) = duck_connection(odd).execute("SELECT count(*) FROM ratings WHERE rated_at IS NULL").fetchone()
    assert sr.rows_without_time(spark, out).first()["n_without_time"] == n


def test_validation_quarantines_every_failing_row_once(spark, odd, scratch):
    out = os.path.join(scratch, "valid")
    st.streaming_telemetry_validation(spark, odd, out)
    bad = st.quarantined_rows(spark, out)
    con = duck_connection(odd)
    (n_bad,) = con.execute(f"SELECT count(*) FROM telemetry WHERE line_no NOT IN (SELECT line_no FROM ({st.STREAMING_TELEMETRY_VALIDATION_SQL}))").fetchone()
    assert bad.count() == n_bad
    assert bad.select("line_no").distinct().count() == n_bad
