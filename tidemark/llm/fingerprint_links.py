"""Grouping near-duplicate documents by fingerprints that differ in few bits.

A document's fingerprint is the majority, bit by bit, of the hashes of its word shingles.
Candidates come from covering masks: each of the 64 bits gets a non-zero vector of r + 1 bits,
r being the largest number of differing bits, and each non-zero vector v of that length gives a
mask of the bits whose vectors have an odd product with v.  At most r differing bits span less
than the whole space, so some v is orthogonal to all of them: under its mask the two fingerprints
are equal.  Every pair of linked fingerprints thus meets in one of the 2^(r+1) - 1 tables.

Equal fingerprints are one entry.  In a bucket of a table, each entry is compared until it has a
link.  Buckets with more than ``DENSE`` entries aren't compared: each entry there is filed under
all values that differ from it in at most r / 2 of the bits outside the mask.  Entries filed
together are within r bits of each other, linked entries always meet, and no value has more than a
few hundred entries, so the work grows with the bucket's size and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.scratch import stored

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BITS = 64
# Most entries of a bucket that are compared with each other.
DENSE = 4096


def covering_masks(radius: int) -> list[int]:
    """Masks over 64 bits; any two values that differ in at most ``radius`` bits are equal under one of them."""
    vectors = range(1, 1 << (radius + 1))
    return [sum(1 << bit for bit in range(BITS) if (vectors[bit % len(vectors)] & v).bit_count() % 2) for v in vectors]


def signed(value: int) -> int:
    """The 64 bits of ``value`` as Spark's signed long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text in UTF-8 (as a signed long); 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    total = np.zeros(BITS, np.int64)
    for at in range(0, shingles, 1 << 16):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                              for i in range(at, min(shingles, at + (1 << 16)))), np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > shingles, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits) of every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], bits], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id bigint, bits bigint")


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all ``values`` connected by steps of at most ``radius`` bits, one less than the values of a group."""
    links, left = [], values.view(np.uint64)  # the count of a negative number's bits is that of its absolute value
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count(left ^ value) <= radius
            if near.any():
                links += [(signed(int(value)), signed(int(other))) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """(a, b) links within each row's ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            values = members.flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))])
            links = [link for a, b in zip(ends[:-1], ends[1:]) for link in spanning_links(values[a:b], radius)]
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return buckets.select("members").mapInArrow(run, "a bigint, b bigint")


def dense_links(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """(a, b) links among ``entries(mask, key, bits)`` of the same mask and key, in any number."""
    near = []
    for mask in masks:
        free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        near.append([signed(sum(flips)) for n in range(radius // 2 + 1) for flips in combinations(free, n)])
    # With an odd radius, one of two linked values may lie one bit further from the value between them.
    if radius % 2:
        raise ValueError("dense buckets need an even radius")
    flips = entries.sparkSession.createDataFrame(list(enumerate(near)), "mask int, flips array<bigint>")
    filed = entries.join(F.broadcast(flips), "mask").select("mask", "bits", F.explode("flips").alias("flip"))
    groups = filed.groupBy("mask", F.col("bits").bitwiseXOR(F.col("flip")).alias("between")).agg(F.collect_set("bits").alias("members"))
    return groups.where(F.size("members") > 1).select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()


def links(entries: DataFrame, radius: int = RADIUS, dense: int = DENSE) -> DataFrame:
    """(a, b) links that connect all distinct ``entries(bits)`` which steps of at most ``radius`` differing bits connect."""
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("key")) for i, m in enumerate(masks)])
    filed = entries.select("bits", F.explode(tables).alias("t")).select("t.mask", "t.key", "bits")
    shared = stored(filed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    sparse = filed.join(shared.where(F.col("n") <= dense), ["mask", "key"]).groupBy("mask", "key").agg(F.collect_list("bits").alias("members"))
    crowded = filed.join(shared.where(F.col("n") > dense), ["mask", "key"]).select("mask", "key", "bits")
    return bucket_links(sparse, radius).union(dense_links(crowded, masks, radius)).distinct()


def near_duplicates(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Groups of ``docs(doc_id, text)`` under links of at most ``radius`` differing bits; other columns are not read.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that links lead to, its own included.  Letters A-Z are lower-cased and white space is ASCII; a text
    with fewer than four words is one shingle.  Null and blank texts have fingerprint 0 and link like any other.
    Rows with a null doc_id take part; a group without any id has a null component.  A text of any length is
    hashed whole.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    entries = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "entries")
    groups = components(links(entries.select("bits"), radius))
    member = entries.join(groups, entries.bits == groups.node, "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(least, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
