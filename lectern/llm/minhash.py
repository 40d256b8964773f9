"""Near duplicates by the similarity of word shingles, found through MinHash signatures.

A text's set are its distinct word shingles. Its signature holds SYMBOLS values of 16 bits; the share of values
in which two signatures agree estimates the similarity of their sets. Signatures that differ in up to MOST_ERRORS values
are all found: cut into CHUNKS of four values, two such signatures agree in one chunk but for one value at
most. So each chunk is looked up four times, each time with another value left out. At the similarity of
0.85, a link between two sets is missed once in 300,000 times; more similar sets are missed less often.

Candidates count as links only if their full sets are similar enough. To find what is connected without comparing all
pairs of a large group, all members that share a key are first compared with the most central of them. What this leaves apart can
only be similar if it shares one of its rarest shingles, early enough in the order from rare to common that what
follows suffices for the similarity. Few pairs do, also among thousands of copies that differ a little too much.

Equal sets count once, however many texts have them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.common import ship, stored
from lectern.llm.near_duplicates import connected_components

ship(__name__)

SYMBOLS, CHUNKS = 32, 8
MOST_ERRORS = 2 * CHUNKS - 1
SIGNATURE = [f"part_{i}" for i in range(CHUNKS)]
#: Odd factors and masks that make one hash function of a shingle's value into many.
DRAWN = np.random.default_rng(7).integers(0, 1 << 63, (2, SYMBOLS), dtype=np.uint64)
FACTORS, MASKS = DRAWN[0] * np.uint64(2) + np.uint64(1), DRAWN[1]
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
TOGETHER = 4_000_000
#: Rows of up to this many numbers are sent to all executors; more are shuffled.
FEW_ROWS = 1_000_000


def shingle_sets(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts one after another, as 64-bit hashes in order, and how many each text has.

    A-Z are lower-cased, words are runs of anything but ASCII white space. Texts of fewer than ``size`` words have one
    shingle of all of them, texts without words none.
    """
    split = [(t or b"").lower().split() for t in texts]
    words = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, itertools.chain.from_iterable(split)), np.uint64, words.sum())
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    ends = np.cumsum(counts)
    # A shingle's first word, and how many words it has.
    first = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.cumsum(words) - words - ends + counts, counts)
    length = np.repeat(np.minimum(words, size), counts)
    values = np.zeros(len(first), np.uint64)
    for i in range(size):
        here = values * STEP + hashes[np.minimum(first + i, len(hashes) - 1)]
        values = np.where(i < length, here, values)
    values ^= values >> np.uint64(32)
    values *= MIX
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        values[start:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[(ends - counts)[counts > 0]] = True
    before = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], before[ends] - before[ends - counts]


def signatures(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signature of each set, a row of CHUNKS numbers with four values each; zeros for empty sets."""
    found = np.zeros((len(sizes), SYMBOLS), np.uint64)
    some = sizes > 0
    if some.any():
        starts = (np.cumsum(sizes) - sizes)[some]
        for i, (factor, mask) in enumerate(zip(FACTORS, MASKS)):
            found[some, i] = np.minimum.reduceat((values ^ mask) * factor, starts)
    return np.ascontiguousarray(found.astype("<u2")).view("<u8")


def _in_slices(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts in lists of about TOGETHER bytes, so that a batch of long texts needs no more memory than others."""
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py())
        size += len(held[-1] or b"")
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    yield held


def sketch(text: Column, words: int) -> Column:
    """A struct of the set's size ``n_shingles``, its signature and two numbers that equal sets alone share."""
    names = ["n_shingles", "same_1", "same_2", *SIGNATURE]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in names))
    def make(texts: pa.Array) -> pa.Array:
        parts = []
        for some in _in_slices(texts):
            values, sizes = shingle_sets(some, words)
            ends = np.cumsum(sizes)
            same = b"".join(xxhash.xxh3_128_digest(values[a:b].data) for a, b in zip((ends - sizes).tolist(), ends.tolist()))
            parts.append(np.column_stack([sizes.astype(np.uint64), np.frombuffer(same, np.uint64).reshape(-1, 2), signatures(values, sizes)]))
        table = np.concatenate(parts).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(column)) for column in table.T], names=names)

    return make(text)


def shingles(text: Column, words: int) -> Column:
    """The distinct shingles of a text, as hashes."""

    @F.arrow_udf("array<bigint>")
    def make(texts: pa.Array) -> pa.Array:
        parts = [shingle_sets(some, words) for some in _in_slices(texts)]
        sizes = np.concatenate([p[1] for p in parts])
        values = np.concatenate([p[0] for p in parts]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))

    return make(text)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 85) -> DataFrame:
    """Group rows whose shingle sets are linked, directly or through others, by a similarity of ``percent`` of 100.

    The similarity of two sets is the size of their intersection over that of their union. ``percent`` below 85 makes
    missed links likelier. Returns one row per input row: ``id_col``, ``n_shingles`` and ``component_id``, the smallest identifier in the
    row's group. Null texts and texts without words are linked with nothing, so their ``component_id`` is their own identifier. A
    group in which no row has an identifier has a null one. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    rows = stored(texts.select("id", "row", sketch(F.col("text"), words).alias("found")).select("id", "row", "found.*"), "shingle-signatures")
    same = ["same_1", "same_2"]
    sets = rows.where("n_shingles > 0").groupBy("n_shingles", *same, *SIGNATURE).agg(F.min("row").alias("row"), F.min("id").alias("least"))
    nodes = stored(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    roots = connected_components(_links(nodes, texts, words, percent))
    grouped = nodes.select(*same, "node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rows.select("id", "n_shingles", *same).join(grouped.join(least, "root").select(*same, "component_id"), same, "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _links(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of similar sets that connect all that are linked."""
    left_out = [F.lit(~(0xFFFF << 16 * i) if i < 3 else (1 << 48) - 1) for i in range(4)]
    keys = F.posexplode(F.array(*[F.col(part).bitwiseAND(mask) for part in SIGNATURE for mask in left_out])).alias("place", "key")
    every = nodes.select("node", keys)
    shared = every.groupBy("place", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(every.join(shared, ["place", "key"]), "shared-keys")
    sets = _sets_of(members.select("node").distinct(), nodes, texts, words)

    # The member that meets the most others over all keys is the likeliest to be similar to all.
    met = members.groupBy("node").agg(F.sum("members").alias("met"))
    chosen = members.join(met, "node").groupBy("place", "key").agg(F.max(F.struct("met", "node"))["node"].alias("chosen"))
    first = members.join(chosen, ["place", "key"]).where("node != chosen").select(F.col("chosen").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_similar(_near(first, nodes, percent), sets, percent), "similar-sets")
    # Members that share a key but aren't connected yet.
    roots = connected_components(links)
    placed = members.drop("members").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("place", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(split, ["place", "key"], "left_semi").select("node", "root").distinct()
    return links.union(_similar(_sharing_rare_shingles(apart, sets, percent), sets, percent))


def _sharing_rare_shingles(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes with different roots whose sets may be similar, by the place of a shared shingle.

    Every set is put in one order, from rare to common shingles. Two sets share nothing before the first shingle that they have in
    common, so what each has from there on limits what they share.
    """
    every = apart.join(sets, "node").select("node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = Window.partitionBy("node")
    # Shingles that no other set has come first.
    before = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "shingle")) - 1
    rest = every.join(shared, "shingle").select("node", "root", "n", "shingle", (F.col("n") - before).alias("rest"))
    rare = stored(rest.where(100 * F.col("rest") >= percent * F.col("n")), "rare-shingles")
    a, b = (rare.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "n", "rest")]) for side in "ab")
    enough = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = a.join(b, (a["shingle"] == b["shingle"]) & (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b")) & enough)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _near(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures differ in MOST_ERRORS values at most, and whose sizes allow the similarity."""
    for side in "ab":
        own = nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), *[F.col(part).alias(f"{part}_{side}") for part in SIGNATURE])
        pairs = pairs.join(own, side)
    errors = F.lit(0)
    for part in SIGNATURE:
        bits = F.col(f"{part}_a").bitwiseXOR(F.col(f"{part}_b"))
        for shift in (8, 4, 2, 1):  # the lowest bit of each value tells at last whether any of its bits differs
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        errors += F.bit_count(bits.bitwiseAND(F.lit(0x0001000100010001)))
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.where(sizes & (errors <= MOST_ERRORS)).select("a", "b")


def _sets_of(wanted: DataFrame, nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The full sets of the wanted nodes, as (node, shingles)."""
    picked = stored(wanted.join(nodes.select("node", "row"), "node"), "compared-sets")
    few = picked.count() <= FEW_ROWS
    read = texts.select("row", "text").join(F.broadcast(picked) if few else picked, "row")
    return stored(read.select("node", shingles(F.col("text"), words).alias("shingles")), "shingles")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").distinct()
