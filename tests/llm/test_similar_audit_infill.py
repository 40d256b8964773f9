"""Similar shingle sets, filter audits and fill-in-the-middle, each against a plain version on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import filter_audit, minhash

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def groups_by_all_pairs(rows: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable identifier, from comparing all pairs."""
    sets = {}
    for key, text in rows:
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(parts[i : i + 3]) for i in range(max(len(parts) - 2, 1))} if parts else set()
    least = {key: key for key in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    return {key: (len(sets[key]), least[key]) for key in sets}


def edited_copies(text: str, count: int, edits: int, seed: int) -> list[str]:
    rng, found = random.Random(seed), []
    for i in range(count):
        parts = text.split()
        for at in rng.sample(range(len(parts)), edits):
            parts[at] = f"new{i}x{at}"
        found.append(" ".join(parts))
    return found


def test_signatures_estimate_the_similarity():
    # Two sets of 1,000 shingles that share 900: a similarity of 9 / 11.
    errors = []
    for seed in range(300):
        drawn = np.random.default_rng(seed).integers(0, 1 << 63, 1_100, dtype=np.uint64)
        a, b = (minhash.signatures(np.sort(part), np.array([1_000])).view("<u2")[0] for part in (drawn[:1_000], drawn[100:]))
        errors.append((a != b).mean())
    assert np.mean(errors) == pytest.approx(2 / 11, abs=0.02)


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["x", "y", None]), *(rng.random() < p for p in (0.3, 0.5, 0.1, 0.2)), rng.random() < 0.4) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id int, lang string, a boolean, b boolean, c boolean, d boolean, good boolean")
    fails = {letter.upper(): F.col(letter) for letter in "abcd"}
    counts = filter_audit.count_failures(table, F.coalesce("lang", F.lit("")), fails, {"good_lost": F.col("good")})
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_orders(counts, "ABCD", ["good_lost"]).collect()}
    assert len(found) == 3 * 24 * 4
    for part in ("x", "y", ""):
        own, shares = [r for r in rows if (r[1] or "") == part], dict.fromkeys("ABCD", 0)
        for order in map("".join, itertools.permutations("ABCD")):
            left = own
            for step, letter in enumerate(order, 1):
                at = 2 + "ABCD".index(letter)
                removed, left = [r for r in left if r[at]], [r for r in left if not r[at]]
                shares[letter] += len(removed)
                row = found[part, order, step]
                unique = sum(r[at] and sum(r[2:6]) == 1 for r in own)
                assert (row["kept"], row["removed"], row["unique_fails"], row["good_lost"]) == (len(left), len(removed), unique, sum(r[6] for r in removed))
                assert row["redundant"] == sum(r[at] for r in own) - len(removed)
        assert all(found[part, "ABCD", i]["shapley"] == shares["ABCD"[i - 1]] for i in range(1, 5))
    assert filter_audit.audit_orders(counts.limit(0), "ABCD", ["good_lost"]).count() == 0


def test_shares_of_one_or_more_filters():
    rng = random.Random(1)
    for filters in (1, 2, 3, 5):
        removed = [0] + [rng.randint(0, 99) for _ in range(2**filters - 1)]
        total = [0] * filters
        for order in itertools.permutations(range(filters)):
            before = 0
            for i in order:
                total[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert [share * math.factorial(filters) for share in filter_audit.shapley_values(removed)] == total


def test_repeats_of_earlier_rows(spark):
    rows = [(3, "same"), (1, "same"), (1, "same"), (None, "same"), (2, None), (7, None), (9, "other")]
    found = filter_audit.repeats_earlier(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id", "text", "repeat")
    assert sorted(map(tuple, found.where("repeat").collect()), key=str) == [(3, "same", True), (7, None, True)]
