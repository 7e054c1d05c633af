"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A new batch of documents is
reduced to one row per distinct text, the texts that the index lacks are found by a
sort-merge anti-join and appended, and every document is told which one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def new_index(spark: SparkSession, name: str | None = None, buckets: int = BUCKETS) -> str:
    """Create an empty index table and return its name; a session finds it again under that name."""
    name = name or f"text_digests_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, n_docs BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")
    return name


def add_texts(docs: DataFrame, index: str, buckets: int = BUCKETS) -> None:
    """Append the distinct texts of ``docs`` that ``index`` does not hold yet."""
    spark = docs.sparkSession
    firsts = digests(docs).groupBy("digest").agg(F.min("doc_id").cast("bigint").alias("keep_id"), F.count("*").alias("n_docs"))
    known = spark.table(index).select("digest")
    unseen = firsts.join(known.hint("merge"), "digest", "left_anti")
    (unseen.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Add ``docs(doc_id, text)`` to ``index`` and say for each document whether it stays.

    Returns doc_id, keep_id (the document that stays: the smallest id of the batch that
    brought the text), group_size (documents of that batch with the text), kept and
    text_sha256, one row per input row.  A null text equals an empty one.  A row without
    an id is never the one that stays, unless no other has its text.  Rows that repeat an id
    and a text are equal copies and get equal answers.  Other columns are not read.
    """
    add_texts(docs, index)
    # Read without its buckets, the index can be split where one text has very many copies.
    files = docs.sparkSession.table(index).inputFiles()
    found = docs.sparkSession.read.parquet(*files) if files else docs.sparkSession.table(index)
    return digests(docs).join(found, "digest").select(
        "doc_id", "keep_id", F.col("n_docs").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
