"""The corpus operators applied to a folder of tables, one function of (spark, folder) each.

``documents`` holds doc_id, text, lang, source and n_chars, ``labels`` doc_id, quality and toxic, ``pages``
page_id, url and html. Vocabulary files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import (
    digests,
    exact_duplicates,
    filter_audit,
    infill,
    language,
    main_text,
    minhash,
    mixing,
    near_duplicates,
    secrets,
    segmentation,
    token_files,
    toxicity,
)
from lectern.llm.common import remainder
from lectern.session import read_table, work_dir


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays (the largest doc_id) of the texts equal to its own."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = exact_duplicates.mark_exact_duplicates(docs, keep="largest")
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(remainder("doc_id", 5) != 0)
    tagger = toxicity.learn_tagger(docs, labels)
    tagged = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), toxicity.tag_toxicity(F.col("text"), tagger).alias("found"))
    return tagged.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.scan_secrets(F.col("text"), secrets.learn_formats(docs)).alias("found"))
    return found.select("doc_id", "found.*")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each one's place and checksum as read back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"), work_dir(spark, "token-files"))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "shard", "offset", "size")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different subword segmentations of every document, with their sampling weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return segmentation.segment_documents(docs, vocabulary("piece_bpe_32k.model"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    text = main_text.extract_main_text(F.col("html"), main_text.learn_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def digest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document and of an edited version, and how alike these and the next document are."""
    return digests.compare_with_next(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(docs, F.col("size"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    found = language.identify(F.col("text"), language.learn_prototypes(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by the similarity of word triples; the smallest doc_id of each group is kept."""
    groups = minhash.similar_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in every order, and each filter's fair share.

    A document fails A with under 100 words, B if under 80% of its words are distinct, C if over 10% of its
    characters are A-Z, D if it holds any of ``#$%&*|``, and E if a smaller doc_id has the same text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"),
        (F.size(words) < 100).alias("short"),
        (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).alias("repetitive"),
        (100 * capitals > 10 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )
    marks = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.repeats_earlier(docs, "doc_id", "content", "repeated").join(marks, "doc_id", "left")
    failures = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols"), "E": F.col("repeated")}
    counts = filter_audit.count_failures(rows, F.col("part"), failures, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return filter_audit.audit_orders(counts, "ABCDE", ["good_lost", "toxic_lost"])


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for learning to fill gaps, with checksums of the new and the restored text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    made = docs.select("doc_id", infill.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    restored = infill.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
