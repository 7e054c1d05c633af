"""The operators applied to the ``documents`` and ``pages`` tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import (
    digest_index, fingerprint_links, importance_sampling, jaccard_join, license_scan, line_cleaning, packing, repeated_bytes,
    toxicity, web_archive,
)
from tidemark.llm import unigram_pieces as pieces
from tidemark.sources.tables import read_table


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return line_cleaning.judge(read_table(spark, tables_dir, "documents")).drop("clean_text")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text, by a new digest index."""
    return digest_index.deduplicate(read_table(spark, tables_dir, "documents"), digest_index.new_index(spark))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document in training sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), with_ids=False)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left without the 200-byte strings that occur elsewhere too."""
    return repeated_bytes.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_bytes", "spans")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links of 90 % similarity of three-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from its archive through the capture index."""
    return web_archive.archive(read_table(spark, tables_dir, "pages"), with_payload=False).drop("payload")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and rule detections of every document."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return toxicity.score(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).drop("evidence")


def unigram_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their number and checksum, and whether decoding them restores the text."""
    return pieces.encode(read_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its rank among the tenth that is drawn."""
    return importance_sampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links of at most 4 differing fingerprint bits."""
    return fingerprint_links.near_duplicates(read_table(spark, tables_dir, "documents"))
