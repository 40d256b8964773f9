"""Prepares a folder's documents for training a language model, in five stages.

Each stage takes the documents that the one before kept, and its result is stored before the next one
starts. All but the last return the columns of ``documents``; the last returns sampled token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.llm import exact_duplicates, language, mixing, near_duplicates, segmentation
from lectern.llm.common import stored
from lectern.llm.queries import vocabulary
from lectern.session import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, as they hold no letters."""
    return language.drop_unknown_language(docs, language.learn_prototypes(docs))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs, keep="largest")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    return mixing.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled subword segmentations of each document."""
    return segmentation.segment_documents(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("language", recognised_language),
    ("exact duplicates", without_exact_duplicates),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
