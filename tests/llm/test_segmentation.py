"""Sampled segmentations against plain versions that list or sum up all segmentations of short texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lectern.llm import segmentation


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def lattices(file):
    with open(file, "rb") as model:
        return segmentation.Lattices(model.read(), 0.5)


@pytest.fixture(scope="module")
def weights(file):
    """Weight of each piece, by its text."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=file)
    ids = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
    return {vocabulary.id_to_piece(i).replace("▁", " "): (i, (10 - vocabulary.get_score(i)) ** -0.5) for i in ids}


def every_segmentation(text, weights):
    if not text:
        return {(): 1.0}
    found = {}
    for end in range(1, len(text) + 1):
        if text[:end] in weights:
            number, weight = weights[text[:end]]
            found |= {(number, *rest): weight * share for rest, share in every_segmentation(text[end:], weights).items()}
    return found


def test_two_draws_follow_the_probabilities_of_sampling_without_replacement(lattices, weights):
    listed = every_segmentation(" thin", weights)
    shares = {way: weight / sum(listed.values()) for way, weight in listed.items()}
    rounds = 20_000
    drawn = segmentation.sample_segmentations(lattices, ["thin"] * rounds, list(range(1, rounds + 1)), 2)
    pairs = Counter(tuple(tuple(lattices.ids(way).tolist()) for way, _, _ in samples) for samples in drawn)
    assert all(a != b for a, b in pairs)
    for (a, b), count in pairs.items():
        due = shares[a] * shares[b] / (1 - shares[a])
        assert abs(count / rounds - due) < 5 * math.sqrt(due / rounds) + 1e-3
    # Weighting each sample by its inclusion probability gives every segmentation a total of one on average.
    totals = Counter()
    for samples in drawn:
        for way, log, inclusion in samples:
            key = tuple(lattices.ids(way).tolist())
            assert math.isclose(math.exp(log), shares[key], rel_tol=1e-4)
            totals[key] += math.exp(log - inclusion)
    assert abs(sum(totals.values()) / rounds - 1) < 0.03
    assert all(abs(totals[key] / rounds - share) < 0.03 for key, share in shares.items())


def test_pieces_cross_the_blocks_of_long_runs(lattices, weights):
    text = "".join("international"[i % 13] for i in range(333))
    unit = " " + text
    total = [0.0] * len(unit) + [1.0]
    for i in reversed(range(len(unit))):
        total[i] = sum(weights[unit[i:end]][1] * total[end] for end in range(i + 1, min(i + 16, len(unit)) + 1) if unit[i:end] in weights)
    spelled = {number: (piece, weight) for piece, (number, weight) in weights.items()}
    crossed = set()
    for ((way, log, _),) in segmentation.sample_segmentations(lattices, [text] * 200, list(range(200)), 1):
        pieces = [spelled[i] for i in lattices.ids(way).tolist()]
        assert "".join(piece for piece, _ in pieces) == unit
        assert math.isclose(log, sum(math.log(weight) for _, weight in pieces) - math.log(total[0]), rel_tol=1e-4)
        ends = np.cumsum([len(piece) for piece, _ in pieces]).tolist()
        crossed |= {border for border in range(48, len(unit), 48) if border not in ends}
    assert crossed == set(range(48, len(unit), 48))


def test_copies_get_samples_of_their_own_and_all_decode(spark, file):
    texts = {1: "an uncommonly interesting sentence " * 5, 2: "日本語" * 100 + "ﬁ▁ \0", 3: "", 4: None, None: "without an identifier"}
    rows = [(i, text) for i, text in texts.items() for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    found = segmentation.segment_documents(docs, file).withColumn("text", segmentation.decode(F.col("ids"), file)).collect()
    assert all(r["restored"] and r["text"] == (texts[r["doc_id"]] or "") for r in found)
    assert len({tuple(r["ids"]) for r in found if r["doc_id"] == 1}) == 6
    again = segmentation.segment_documents(docs, file).collect()
    assert [r["ids"] for r in again] == [r["ids"] for r in found]


def test_decoding_of_null_and_of_ids_cut_within_a_character(spark, file):
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=file)
    parts = [vocabulary.piece_to_id(p) for p in ("▁", "<0xE2>", "<0x82>")]
    lists = spark.createDataFrame([(1, parts), (2, None), (3, [])], "id int, ids array<int>")
    found = {r["id"]: r["text"] for r in lists.select("id", segmentation.decode(F.col("ids"), file).alias("text")).collect()}
    assert found == {1: "�", 2: None, 3: ""}
