"""Language identification with hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1. A trigram's vector binds (multiplies) the vectors of its
letters, each permuted by its position; a text's vector bundles (adds) those of its trigrams. The texts
of a language bundle into its prototype, and a text gets the language whose prototype has the largest
cosine with it. Words are padded, so that how they begin and end counts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import ship, spread

ship(__name__)

DIMENSIONS = 512
TRAINING_DOCS = 5_000
UNKNOWN = "und"
GROUP_CHARS = 400_000
GROUP_TRIGRAMS = 4_096


class Letters:
    """Tells letters from other characters and gives each letter its vector."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.vectors: dict[int, np.ndarray] = {}
        self.is_letter = np.zeros(0x110000, np.int8)  # 1: letter, -1: not, 0: not looked up yet

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct trigrams of the letters of a text (as one number each), and their counts."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.is_letter[codes]
        if (kinds == 0).any():
            for code in np.unique(codes[kinds == 0]).tolist():
                self.is_letter[code] = 1 if chr(code).isalpha() else -1
            kinds = self.is_letter[codes]
        letters = kinds > 0
        if not letters.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        padded = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.int64)
        padded = padded[np.concatenate([[True], (padded[1:] != 0) | (padded[:-1] != 0)])]  # one pad between words
        return np.unique((padded[:-2] << 42) | (padded[1:-1] << 21) | padded[2:], return_counts=True)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        bound = np.ones((len(trigrams), self.dimensions), np.int8)
        for place, shift in enumerate((42, 21, 0)):
            codes, at = np.unique((trigrams >> shift) & 0x1FFFFF, return_inverse=True)
            bound *= np.stack([np.roll(self._vector(c), place) for c in codes.tolist()])[at]
        return bound.astype(np.float32)

    def _vector(self, code: int) -> np.ndarray:
        if code not in self.vectors:
            self.vectors[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), self.dimensions)
        return self.vectors[code]

    def bundle(self, texts: list[str]) -> np.ndarray:
        """A row for each text: the sum of its trigrams' vectors, all zero without letters."""
        found = [self.trigrams(t) for t in texts]
        total = np.zeros((len(texts), self.dimensions), np.float32)
        names, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        counts = np.concatenate([f[1] for f in found])
        rows = np.repeat(np.arange(len(texts)), [len(f[0]) for f in found])
        for start in range(0, len(names), GROUP_TRIGRAMS):
            here = (at >= start) & (at < start + GROUP_TRIGRAMS)
            table = np.zeros((len(texts), min(GROUP_TRIGRAMS, len(names) - start)), np.float32)
            table[rows[here], at[here] - start] = counts[here]
            total += table @ self.bind(names[start : start + GROUP_TRIGRAMS])
        return total


def _groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts, up to 64 or about GROUP_CHARS characters at a time."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if len(group) == 64 or chars > GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", most: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """The unit prototype of each language, from about ``most`` labelled documents of each at most.

    The documents are picked by a hash of their identifier. Rows without text or language don't count;
    with none left there are no languages.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), spread(id_col).alias("at"))
    sizes = labelled.groupBy("lang").count().select(F.col("lang"), (F.lit(float(most)) / F.col("count")).alias("share"))
    sample = labelled.join(F.broadcast(sizes), "lang").where("at < share").select("lang", "text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(), {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            at = 0
            for group in _groups(batch.column("text").to_pylist()):
                vectors = letters.bundle(group)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
                for lang, vector in zip(langs[at : at + len(group)], vectors):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
                at += len(group)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()), "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    parts = sample.mapInArrow(add, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("place", "value"))
    # Rounded, so that the order of the additions doesn't show.
    rows = parts.groupBy("lang", "place").agg(F.round(F.sum("value"), 6).alias("value")).collect()
    prototypes = {lang: np.zeros(DIMENSIONS) for lang in sorted({r["lang"] for r in rows})}
    for r in rows:
        prototypes[r["lang"]][r["place"]] = r["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in prototypes.items() if v.any()}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with its prototype (0 at least).

    Null texts, texts without letters and any text if no language was learned get ``und`` and 0. Of
    equally close languages the first by name wins.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    table = np.stack(list(prototypes.values())).T.astype(np.float32) if prototypes else np.zeros((DIMENSIONS, 0), np.float32)

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        letters, langs, scores = Letters(), [], []
        for group in _groups(texts.to_pylist()):
            vectors = letters.bundle(group)
            length = np.linalg.norm(vectors, axis=1)
            cosines = np.column_stack([vectors @ table / np.maximum(length, 1)[:, None], np.full(len(group), -2.0)])
            best = np.where(length > 0, cosines.argmax(axis=1), len(names) - 1)
            langs.extend(names[best])
            scores.extend(np.clip(cosines[np.arange(len(group)), best], 0, 1))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return nearest(text)


def drop_unknown_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows whose text has a recognisable language. If no language was learned, those whose text has a letter."""
    text = F.col(text_col)
    return docs.where(identify(text, prototypes)["lang"] != UNKNOWN if prototypes else text.rlike(r"\p{L}"))
