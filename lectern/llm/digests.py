"""Digests that tell how alike whole texts are: quartiles of hashed byte triplets.

Every three neighbouring bytes fall into one of 256 buckets by a hash. The digest says for each bucket
in which quartile of all bucket counts its own count lies, and about how long the text is. Unlike a
checksum it changes little when a text changes little.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import in_key_order, ship

ship(__name__)

BUCKETS = 256
#: Mean difference of two independent quartiles (0 to 3).
CHANCE = 1.25
#: Length steps: one for each doubling of the square root's size, compared up to this many apart.
LENGTH_STEPS = 16


def digest(text: str) -> str:
    """Hex digest of a text: one byte for the length, then two bits for each bucket."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    triplets = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if len(data) > 2 else data[:0]
    counts = np.bincount((triplets * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    ranks = np.searchsorted(np.percentile(counts, [25, 50, 75]), counts, side="left").astype(np.uint8)
    codes = ranks.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    length = int(2 * np.log2(len(data) + 1))
    return f"{length:02x}" + codes.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling with their difference to 0, where unrelated texts are.

    The difference adds up the distances of the buckets' quartiles and of the lengths; it is bounded
    by what chance gives.
    """
    codes = [np.frombuffer(bytes.fromhex(x), np.uint8) for x in (a, b)]
    ranks = [(c[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3 for c in codes]
    apart = np.abs(ranks[0].astype(int) - ranks[1]).sum() + min(abs(int(codes[0][0]) - int(codes[1][0])), LENGTH_STEPS)
    return 1.0 - min(apart / (CHANCE * BUCKETS), 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int | None = None) -> DataFrame:
    """Digest every text and compare it with an edited text and with the next row's text.

    Rows follow each other by descending identifier, those without one last and equal ones by text;
    the first row follows the last. The edited text is :func:`edited`. Returns one row per input row:
    the identifier, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts count as empty. An empty table gives an empty result.

    The rows are dealt into ranges once. The first row of each range (one per range) goes to the
    range before it as well, so that every row meets its successor in its own task.
    """
    slots = slots or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select((-F.col(id_col)).alias("turn"), F.col(id_col).alias("id"), text.alias("text"))
    rows, slot = in_key_order(rows, "turn", slots)
    # Rows without an identifier come last.
    rows = rows.withColumn(slot, F.when(F.col("turn").isNull(), F.lit(slots)).otherwise(F.col(slot))).withColumn("hash", F.xxhash64("text"))
    first = F.min(F.struct(F.col("turn").isNull().alias("none"), "turn", "hash")).alias("first")
    heads = sorted((r[slot], r["first"]["turn"], r["first"]["hash"]) for r in rows.groupBy(slot).agg(first).collect())
    before = [(turn, hash_, heads[i - 1][0]) for i, (_, turn, hash_) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(before, "first_turn bigint, first_hash bigint, before int")
    is_first = F.col("turn").eqNullSafe(F.col("first_turn")) & (F.col("hash") == F.col("first_hash"))
    places = F.array_compact(F.array(F.struct(F.col(slot).alias("slot"), F.lit(False).alias("guest")), F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("slot"), F.lit(True).alias("guest")))))
    dealt = rows.join(F.broadcast(guests), is_first, "left").select("id", "text", "turn", "hash", F.explode(places).alias("place")).select("place.*", "id", "turn", "hash", "text")
    order = ["slot", "guest", F.col("turn").asc_nulls_last(), "hash"]
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row that waits for its successor: slot, id, text, digest
        for batch in batches:
            out = []
            for place, guest, key, text in zip(*(batch.column(n).to_pylist() for n in ("slot", "guest", "id", "text"))):
                own = digest(text)
                if last and last[0] == place:
                    out.append(_compared(*last[1:], text, own))
                last = None if guest else (place, key, text, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    return dealt.repartitionById(slots + 1, "slot").sortWithinPartitions(*order).mapInArrow(walk, schema)


def _compared(key: int, text: str, own: str, following: str, next_digest: str) -> tuple:
    new = edited(text, following)
    new_digest = digest(new)
    sha = hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest()
    return key, len(text), sha, own, new_digest, likeness(own, new_digest), likeness(own, next_digest)
