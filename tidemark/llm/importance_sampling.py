"""Drawing documents that look like a target collection.

Words are hashed into buckets.  A bucket's gain is the logarithm of how much more often it occurs
in the target than in the corpus, and a document's weight the mean gain of its words, looked up
in one array.  Gumbel noise, fixed by the document's id, is added, so that taking the highest
scores draws documents without replacement with odds that follow the weights.

The score of the last document drawn is found by selection, without sorting the corpus: blocks
of keys report their medians and sizes, and the weighted median of these medians divides what
remains.  At least a quarter of the keys lies on each side of it, so each round drops at least
that much for certain.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored
from tidemark.llm.words import letter_words
from tidemark.operators.numbering import number_rows

BUCKETS = 10_000
# Keys of which one median is taken, and keys that are few enough to be sorted by themselves.
BLOCK = 1_000_000
FEW = 10_000
# Smallest keys come first: the highest score, then the smallest id; the row number parts repeated rows.
KEY = ["negative_score", "id", "row"]


class _Buckets(dict):
    """Bucket of each word, remembered for up to a million short words."""

    def __missing__(self, word: bytes) -> int:
        bucket = zlib.crc32(word) % BUCKETS
        if len(word) <= 40 and len(self) < 1_000_000:
            self[word] = bucket
        return bucket

    def of(self, text: bytes | None) -> np.ndarray:
        words = letter_words(text)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many words of all texts of ``docs(text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, counts = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(buckets.of(text.as_py()), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log odds of each bucket in the target against the corpus, one added to every count."""
    everything, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, the same for an id on every run."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scores(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_features, weight, score) of every row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held = buckets.of(text.as_py())
                weight = int(gains[held].sum()) // len(held) if len(held) else 0
                rows.append((doc, len(held), weight, weight + noise(seed, doc)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                                             ["doc_id", "n_features", "weight", "score"])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return docs.mapInArrow(run, "doc_id bigint, n_features bigint, weight bigint, score bigint")


def _up_to(keys: np.ndarray, key: tuple) -> np.ndarray:
    """Which rows of ``keys`` are not greater than ``key``."""
    a, b, c = keys.T
    return (a < key[0]) | (a == key[0]) & ((b < key[1]) | (b == key[1]) & (c <= key[2]))


def _medians(keys: DataFrame, low: tuple | None, high: tuple | None, pivot: tuple | None, block: int) -> list:
    """(side, size, median) of every block of the keys above ``low`` up to ``high``: side 0 up to ``pivot``, side 1 beyond."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if low:
                rows = rows[~_up_to(rows, low)]
            if high:
                rows = rows[_up_to(rows, high)]
            first = _up_to(rows, pivot) if pivot else np.ones(len(rows), bool)
            for side, part in enumerate((rows[first], rows[~first])):
                if len(part):
                    middle = part[np.lexsort(part.T[::-1])[(len(part) - 1) // 2]]
                    yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (side, len(part), *middle)], ["side", "n", *KEY])

        held, size = [], 0
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns], axis=1))
            size += len(batch)
            if size >= block:
                yield from parts(np.concatenate(held))
                held, size = [], 0
        if size:
            yield from parts(np.concatenate(held))

    # Whole files without a score in the range are skipped.
    if low:
        keys = keys.where(F.col(KEY[0]) >= low[0])
    if high:
        keys = keys.where(F.col(KEY[0]) <= high[0])
    return keys.mapInArrow(run, "side bigint, n bigint, negative_score bigint, id bigint, row bigint").collect()


def key_at(keys: DataFrame, rank: int, block: int = BLOCK, few: int = FEW) -> tuple[int, int, int]:
    """The ``rank``-th smallest of the distinct ``keys``, counted from 1."""
    low = high = pivot = None
    while True:
        found = _medians(keys, low, high, pivot, block)
        first = sum(r.n for r in found if r.side == 0)
        side = int(rank > first)
        if pivot:
            low, high = (pivot, high) if side else (low, pivot)
        rank -= first if side else 0
        medians = sorted((tuple(r)[2:], r.n) for r in found if r.side == side)
        left = sum(n for _, n in medians)
        if left <= few:
            break
        passed = 0
        for pivot, n in medians:
            passed += n
            if 2 * passed >= left:
                break
    rest = keys.where(_after(low) & _not_after(high)).orderBy(*KEY).limit(rank).collect()
    return tuple(rest[-1])


def _not_after(key: tuple | None) -> Column:
    return F.lit(True) if key is None else F.struct(*KEY) <= F.struct(*[F.lit(k).cast("bigint") for k in key])


def _after(key: tuple | None) -> Column:
    return F.lit(True) if key is None else ~_not_after(key)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             block: int = BLOCK, few: int = FEW) -> DataFrame:
    """Draw ``percent`` of the ``docs(doc_id, text)`` with at least ``min_words`` words towards ``target(text)``.

    Returns one row per row of ``docs``: doc_id, n_features (its words), weight, score, and rank from 1 for
    those drawn, null for the others.  Equal scores go to the smaller id, a null id last; repeated rows are
    scored and drawn each.  A text that is null or has no words weighs 0 and isn't drawn; texts of any length
    are scored whole.  Without target texts, the weights favour rare words.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    named = scores(docs, gains, seed).withColumn("row", F.monotonically_increasing_id())
    named = named.withColumn("negative_score", -F.col("score")).withColumn("id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    scored = stored(named.sortWithinPartitions("negative_score"), "scores")
    long_enough = F.col("n_features") >= min_words
    wanted = percent * scored.where(long_enough).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    drawn = long_enough & _not_after(key_at(scored.where(long_enough).select(*KEY), wanted, block, few))
    ranked = number_rows(scored.where(drawn), [F.col(k) for k in KEY], "rank")
    return ranked.select(*columns, "rank").union(scored.where(~drawn).select(*columns, F.lit(None).cast("bigint")))
