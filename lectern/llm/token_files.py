"""Token ids as framed binary records, with an index for reads in any order.

A shard is a file of records, in ascending order of the document identifier. Numbers are little-endian::

    length of the payload    8 bytes
    checksum of the length   4 bytes
    payload                  identifier (8 bytes), bytes per id (1 byte: 2 or 4), token ids
    checksum of the payload  4 bytes
    line feed                1 byte

A checksum is the CRC-32, rotated by 15 bits and moved by a constant, so that files that hold
checksums themselves stay safe to check. The index is a Parquet table with a row per record: its
shard, offset and size, so that a shuffled reader fetches any record without scanning.

Spark's own text writer stores the records (the line feed is its line end), so shards appear only when
their task has committed, on any storage that Spark can write to.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm.common import in_key_order, kept, ship

ship(__name__)

NO_ID = -(1 << 63)
SHARD_CHARS = 16_000_000
CACHED_WORDS = 400_000
#: Key ranges, each sorted and written by one task, and records in a file at most.
MOST_RANGES, SHARD_RECORDS = 4_000, 20_000
#: Words with capitals, punctuation, digits and different white space between and around them.
PROBE = " Two  words,\tthen 12 more:\n\n\"don't\" Stop... déjà größer. ".encode()
#: Most words: letters that no normalisation changes, then punctuation, which tokenizers part from letters.
PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
INDEX_SCHEMA = "doc_id bigint, shard bigint, offset bigint, size bigint, n_tokens bigint, ids_crc32 bigint"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray, width: int) -> bytes:
    payload = struct.pack("<qB", NO_ID if key is None else key, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


def records(shard: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Offset, size, identifier and token ids of each record; raises ValueError where a checksum fails."""
    at = 0
    while at < len(shard):
        head = shard[at : at + 8]
        (length,) = struct.unpack("<Q", head)
        end = at + 16 + length
        if struct.unpack_from("<I", shard, at + 8)[0] != masked_checksum(head) or end >= len(shard):
            raise ValueError(f"damaged record length at byte {at}")
        payload = shard[at + 12 : end - 4]
        if struct.unpack_from("<I", shard, end - 4)[0] != masked_checksum(payload):
            raise ValueError(f"damaged record at byte {at}")
        key, width = struct.unpack_from("<qB", payload)
        yield at, end + 1 - at, None if key == NO_ID else key, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4")
        at = end + 1


class WordEncoder:
    """Encodes whole texts word by word, remembering the ids of words it has seen.

    This gives the tokenizer's own ids if it treats words apart: white space only separates tokens, and case doesn't
    matter. PROBE tells whether it does, and whether the letters of a plain word can go straight to the tokenizer's
    model, which takes a fraction of the time. For other tokenizers, and for texts that may hold special tokens, whole
    texts go to the tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special and t.content.startswith("<|")]
        self.mark, self.mark_id = special[0] if special else ("", None)
        self.model, self.words_apart = self.tokenizer.model, bool(special)
        # Models may know a letter by other characters, such as one for each of its bytes.
        split = self.tokenizer.pre_tokenizer
        self.spelt = {ord(c): "".join(piece for piece, _ in split.pre_tokenize_str(c)) for c in ACCENTED} if split else {}
        for self.plain in (True, False):
            self.forget(0)
            if self.encode([PROBE])[0].tolist() == self._whole(PROBE).tolist():
                break
        else:
            self.words_apart = False

    def forget(self, keep: int) -> None:
        """Forget all words but those learned first, among which are the commonest."""
        self.known = dict(itertools.islice(self.known.items(), keep)) if keep else {}
        self.tails: dict[bytes, list[int]] = {b"": []}
        self.starts = self.starts[: keep + 1].copy() if keep else np.zeros(1, np.int64)
        self.ids = self.ids[: self.starts[-1]].copy() if keep else np.zeros(0, np.uint32)

    def learn(self, words: list[bytes]) -> None:
        """Remember new words."""
        ids, ends, learned, others = [], [], [], []
        for word in words:
            plain = self.plain and PLAIN.fullmatch(word)
            if not plain:
                others.append(word)
                continue
            letters, tail = plain.groups()
            if tail not in self.tails:
                self.tails[tail] = self.tokenizer.encode(tail.decode(), add_special_tokens=False).ids
            ids += [token.id for token in self.model.tokenize(letters.decode().translate(self.spelt))]
            ids += self.tails[tail]
            ends.append(len(ids))
            learned.append(word)
        self._remember(learned, np.array(ids, np.uint32), np.array(ends, np.int64))
        if others:
            self._remember(others, *self._marked(others))

    def _marked(self, words: list[bytes], together: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words and where each word's end. Many are encoded at a time, with a special token after each to tell them apart."""
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        texts = ["".join(w.decode("utf-8", "replace") + self.mark for w in group) for group in groups]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), marks - np.arange(len(marks))

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.forget(CACHED_WORDS // 2)
        apart = [self.words_apart and b"<|" not in t for t in texts]
        split = [t.lower().split() if a else [] for t, a in zip(texts, apart)]
        words = list(itertools.chain.from_iterable(split))
        at = np.fromiter(map(self.known.get, words, itertools.repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            missed = [words[i] for i in new.tolist()]
            self.learn(list(dict.fromkeys(missed)))
            at[new] = [self.known[w] for w in missed]
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        parts = np.split(ids, ends[np.cumsum([len(w) for w in split])][:-1]) if texts else []
        return [part if a else self._whole(t) for t, a, part in zip(texts, apart, parts)]

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = 1) -> DataFrame:
    """Encode every text and write the ids below ``folder``: shards in ``records``, the index in ``index``.

    ``end_id`` is appended to each document. Null texts count as empty; rows without an identifier come
    first; rows that repeat an identifier follow each other. Returns the index as read back, with each
    record's ``start``: the number of ids in all records before it. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(-(-chars // SHARD_CHARS), MOST_RANGES))
    rows, slot = in_key_order(rows, "id", slots)
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"encoder{zlib.crc32(shared.value.encode())}", lambda: WordEncoder(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode(part.column("text").cast(pa.binary()).to_pylist())
                frames = [frame(key, np.append(i, end), width) for key, i in zip(part.column("id").to_pylist(), ids)]
                yield pa.record_batch({"record": pa.array(frames, pa.binary())})

    ordered = rows.repartitionById(slots, slot).sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text"))
    written = ordered.select("id", "text").mapInArrow(encode, "record binary")
    written.select(F.col("record").cast("string")).write.options(compression="none", maxRecordsPerFile=SHARD_RECORDS).text(f"{folder}/records")
    _index(spark, f"{folder}/records").write.parquet(f"{folder}/index")
    return with_starts(spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index"))


def _index(spark: SparkSession, shards: str) -> DataFrame:
    """A row for each record, from reading and checking all shards."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                found = [(key, shard, at, size, len(ids), zlib.crc32(ids.tobytes())) for at, size, key, ids in records(content.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 6, names=INDEX_SCHEMA.replace(" bigint", "").split(", "))

    return _shards(spark, shards).mapInArrow(scan, INDEX_SCHEMA)


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    # A task's number, and that of the file among those it wrote.
    task, file = (F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)", i).cast("bigint") for i in (1, 2))
    number = task * 1_000_000 + file
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select(number.alias("shard"), "content")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, counting ids over shards in their order and over records by offset."""
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    first = shards.select("shard", F.coalesce(F.sum("ids").over(before.orderBy("shard")), F.lit(0)).alias("first"))
    within: Column = F.coalesce(F.sum("n_tokens").over(before.partitionBy("shard").orderBy("offset")), F.lit(0))
    return index.withColumn("within", within).join(first, "shard").withColumn("start", F.col("first") + F.col("within")).drop("within", "first")


def read_records(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The token ids of the ``wanted`` rows of the index, as (doc_id, ids): each found at its offset in its shard.

    Shards are loaded one at a time; they hold SHARD_RECORDS records at most.
    """
    places = wanted.groupBy("shard").agg(F.collect_list(F.struct("offset", "size")).alias("places"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places").to_pylist()):
                shard = memoryview(content.as_buffer())
                found = [r for p in places for r in records(bytes(shard[p["offset"] : p["offset"] + p["size"]]))]
                yield pa.record_batch({"doc_id": pa.array([r[2] for r in found], pa.int64()), "ids": pa.array([r[3].astype(np.int64) for r in found], pa.list_(pa.int64()))})

    return _shards(spark, f"{folder}/records").join(places, "shard").mapInArrow(fetch, "doc_id bigint, ids array<bigint>")
