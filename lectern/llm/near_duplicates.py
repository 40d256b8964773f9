"""Near duplicates by SimHash fingerprints at a small bit distance.

Finding all pairs of fingerprints within ``distance`` bits goes through an embedding. The 64 bits are
cut into 32 segments, and a fingerprint becomes the vector of its segments' bit counts. The Manhattan
distance of two vectors is never more than the bit distance, so it rules pairs out safely. Writing each
count in unary (00, 01, 11) makes that Manhattan distance the number of differing bits of two words.

The vectors lie on a grid: their segments form ``distance + 3`` blocks, and two vectors within
``distance`` agree on three blocks at least. Vectors are joined where they share such a cell; pairs in a
cell pass if the Manhattan distance allows it, and then the fingerprints themselves are compared.

Equal fingerprints count once. Cells with many members are dealt into pairs of bounded chunks, and a
chunk pair reports only as many links as keep its members connected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import ship, stored

ship(__name__)

SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
CHUNK = 2_000
SHORT_RUN = 16


def fingerprint(text: Column, words: int = 3) -> Column:
    """64-bit SimHash of the word shingles of whole texts, as a (signed) long.

    A-Z are lower-cased; words are runs of anything but ASCII white space. Each shingle of ``words``
    words, repeats included, votes with its XXH64 (seed 42); a bit is set if more than half the votes
    set it. Texts with fewer words have one shingle of all of them. Texts without words and null give 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(t, words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return simhash(text)


def _simhash(text: bytes | None, size: int) -> int:
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    if len(parts) <= size:
        shingles = [line]
    else:
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths + 1) - 1
        shingles = [line[a:b] for a, b in zip((ends - lengths).tolist(), ends[size - 1 :].tolist())]
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(s, 42) for s in shingles], np.uint64)
    ones = np.unpackbits(votes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(votes), bitorder="little").view(np.int64)[0])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Group rows whose fingerprints are linked, directly or through others, by at most ``distance`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest
    identifier in the row's group. Null and empty texts share fingerprint 0. A group in which no row
    has an identifier has a null ``component_id``. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col), fingerprint(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    roots = connected_components(_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The input without the rows whose group holds a smaller identifier; rows without one stay."""
    groups = near_duplicate_groups(docs, id_col, **options)
    return docs.join(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _unary_counts(bits: Column) -> Column:
    """The bit counts of the 2-bit segments, each written as 00, 01 or 11."""
    even = F.lit(EVEN_BITS)
    low, high = bits.bitwiseAND(even), F.shiftrightunsigned(bits, 1).bitwiseAND(even)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cell_masks(distance: int) -> list[int]:
    """Masks that keep three of ``distance + 3`` blocks of segments, in every combination."""
    blocks = distance + 3
    edges = [SEGMENTS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << 2 * b) - 1) ^ ((1 << 2 * a) - 1) for a, b in itertools.pairwise(edges)]
    return [_signed(sum(chosen)) for chosen in itertools.combinations(masks, 3)]


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints within ``distance`` that connect all that are linked."""
    counts = _unary_counts(F.col("fingerprint"))
    cells = prints.select("fingerprint", F.posexplode(F.array(*[counts.bitwiseAND(F.lit(m)) for m in _cell_masks(distance)])).alias("blocks", "cell"))
    shared = cells.groupBy("blocks", "cell").count().where("count > 1")
    members = cells.join(shared, ["blocks", "cell"]).withColumn("chunks", F.ceil(F.col("count") / CHUNK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    keys = ["blocks", "cell", "low", "high"]
    pairs = dealt.select("blocks", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                now = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(5)])
                held = now if held is None else np.concatenate([held, now])
            if held is None or not len(held):
                continue
            fresh = np.flatnonzero((held[1:, :4] != held[:-1, :4]).any(axis=1)) + 1
            # The last group may go on in the next batch.
            whole = len(held) if batch is None else int(fresh[-1]) if len(fresh) else 0
            ready, held = held[:whole], held[whole:]
            starts = np.concatenate([[0], fresh[fresh < whole]]).astype(np.int64)
            if whole:
                a, b = _compare_groups(ready[:, 4].copy().view(np.uint64), starts, distance)
                yield pa.record_batch({"a": pa.array(a.astype(np.int64)), "b": pa.array(b.astype(np.int64))})

    found = pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint")
    return found.distinct()


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Whether fingerprints are within ``distance``; the Manhattan distance of bit counts is tested first."""
    even, one = np.uint64(EVEN_BITS), np.uint64(1)

    def unary(x: np.ndarray) -> np.ndarray:
        low, high = x & even, (x >> one) & even
        return (low | high) | ((low & high) << one)

    near = np.bitwise_count(unary(a) ^ unary(b)) <= distance
    return near & (np.bitwise_count(a ^ b) <= distance)


def _compare_groups(prints: np.ndarray, starts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each group of ``prints``; groups begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(prints)))
    left, right = [], []
    ends = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat(sizes <= SHORT_RUN, sizes))
    for gap in range(1, SHORT_RUN):  # all pairs of short groups, by their distance in the list
        at = at[at + gap < ends[at]]
        near = at[_near(prints[at], prints[at + gap], distance)]
        left.append(prints[near])
        right.append(prints[near + gap])
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        a, b = _spanning_links(prints[start : start + size], distance)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def _spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all linked members of one group: fewer than it has members."""
    left, right, waiting, rest = [], [], [], prints
    while len(rest):
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
            continue
        here = waiting.pop()
        near = _near(here, rest, distance)
        left.append(np.full(near.sum(), here, np.uint64))
        right.append(rest[near])
        waiting.extend(rest[near])
        rest = rest[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` reachable from each node of the links (a, b), as ``root``; roots are left out.

    Every round hangs all larger neighbours of a node on its smallest one, then each node's smaller
    neighbours on the smallest of them. The rounds needed grow with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), "links")
    seen = None
    while (now := tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())) != seen and now[0]:
        seen = now
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("root"))
        links = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        hung = links.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        links = stored(hung.where("node != root").distinct(), "links")
    return links
