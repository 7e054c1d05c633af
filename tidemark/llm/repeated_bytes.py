"""Removing long byte strings that occur more than once in a corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases, and the corpus is described by the
dictionary of distinct phrases and by the parse, which says where each one stands.  A trigger
is the position whose rolling hash is the smallest in a window; the window is so chosen that
each string of ``length`` bytes has exactly one, found from its own bytes alone.  The phrase
of a trigger is the text covered by the strings that it belongs to, so:

* equal strings have equal triggers, and a phrase whose trigger is unique holds none;
* strings of a phrase that stands in several places all repeat, without a look at them;
* only where different phrases share a trigger are their suffixes compared, once for each
  phrase of the dictionary however often the parse repeats it.

Suffixes need comparing over ``length`` bytes only, so equal ones are brought together by
trigger and by hash instead of by one global sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.scratch import stored

GRAM = 32  # bytes under the rolling hash
BLOCK = 1 << 20  # bytes of text hashed together
PHRASES = "doc_id bigint, first int, n int, gram bigint, phrase bigint"
CROWD = 20_000  # phrases of a trigger that one task compares; strings of more are spread by their hash

_BYTE_CODES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15


def _blocks(ids: list, texts: list[bytes]) -> Iterator[tuple[list, list[bytes]]]:
    """Consecutive documents of about BLOCK bytes together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK or i == len(texts) - 1:
            yield ids[start:i + 1], texts[start:i + 1]
            start, size = i + 1, 0


def _rolling(codes: np.ndarray) -> np.ndarray:
    """Hashes of every GRAM bytes, doubling the width each time."""
    h, width, factor = codes, 1, _BASE
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return h


def _window_minima(x: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def parse(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Phrases of ``texts`` joined into one: document index, first string, number of strings, trigger's hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashed = _rolling(_BYTE_CODES[data])
    mixed = hashed ^ (hashed >> np.uint64(29))
    order = (mixed * np.uint64(0xBF58476D1CE4E5B9)) & np.uint64(0xFFFFFFFF00000000)
    order |= np.arange(len(order), dtype=np.uint64)  # of equal hashes the first
    owner = (_window_minima(order, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)[:len(owner)]
    inside = np.arange(len(owner)) + length <= ends[doc]
    new = np.flatnonzero(inside & np.concatenate([[True], (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1])]))
    last = np.flatnonzero(inside & np.concatenate([(owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1]) | ~inside[1:], [True]]))
    return doc[new], new, last - new + 1, hashed[owner[new]].astype(np.int64)


def phrases(docs: DataFrame, length: int) -> DataFrame:
    """The parse: where each phrase stands, how many strings start in it, and hashes of its trigger and bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_texts = [t or b"" for t in batch.column("bytes").to_pylist()]
            for ids, texts in _blocks(batch.column("doc_id").to_pylist(), all_texts):
                doc, start, n, gram = parse(texts, length)
                joined = b"".join(texts)
                digest = np.array([xxh3_64_intdigest(joined[a:a + k + length - 1]) for a, k in zip(start.tolist(), n.tolist())], np.uint64)
                begins = np.cumsum([0, *map(len, texts)])[:-1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array((start - begins[doc]).astype("int32")), pa.array(n.astype("int32")),
                    pa.array(gram), pa.array(digest.astype(np.int64))], ["doc_id", "first", "n", "gram", "phrase"])

    return docs.mapInArrow(run, PHRASES)


def _runs(starts: list[int]) -> Iterator[tuple[int, int]]:
    """Consecutive numbers as (first, how many)."""
    at = 0
    for i, x in enumerate(starts):
        if i + 1 == len(starts) or starts[i + 1] != x + 1:
            yield starts[at], i + 1 - at
            at = i + 1


def _spelled(placed: DataFrame, length: int) -> DataFrame:
    """The bytes of each phrase listed for a document; for crowded triggers, one hashed string for each start instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["bytes"].to_pylist(), batch["places"].to_pylist()):
                for p in places:
                    a, k, gram = p["first"], p["n"], p["gram"]
                    if p["crowded"]:
                        rows += [(gram, xxh3_64_intdigest(text[i:i + length]) - 2**63, None, doc, i) for i in range(a, a + k)]
                    else:
                        rows.append((gram, None, text[a:a + k + length - 1], doc, a))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32()]
    names = ["gram", "suffix", "piece", "doc_id", "first"]
    return placed.mapInArrow(run, "gram bigint, suffix bigint, piece binary, doc_id bigint, first int")


def _equal_suffixes(groups: DataFrame, length: int) -> DataFrame:
    """Starts whose strings occur more than once among the phrases of a trigger."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for phrases_here in batch["phrases"].to_pylist():
                seen: set[bytes] = set()
                again: set[bytes] = set()
                for p in phrases_here:
                    piece = p["piece"]
                    strings = [piece[i:i + length] for i in range(len(piece) - length + 1)]
                    own = set(strings)
                    again |= own & seen
                    seen |= own
                    if len(own) < len(strings):
                        again.update(x for x in own if strings.count(x) > 1)
                for p in phrases_here if again else ():
                    piece = p["piece"]
                    starts = [i for i in range(len(piece) - length + 1) if piece[i:i + length] in again]
                    rows += [(p["doc_id"], p["first"] + a, n) for a, n in _runs(starts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, types)], ["doc_id", "first", "n"])

    types = [pa.int64(), pa.int32(), pa.int32()]
    return groups.mapInArrow(run, "doc_id bigint, first int, n int")


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start: doc_id, first and n (so many consecutive starts)."""
    parsed = phrases(docs, length)
    triggers = parsed.groupBy("gram").agg(F.count("*").alias("places"), (F.min("phrase") != F.max("phrase")).alias("mixed"))
    shared = stored(parsed.join(triggers.where("places > 1").select("gram", "mixed"), "gram"), "shared-triggers")
    whole = shared.where("NOT mixed")

    dictionary = shared.where("mixed").groupBy("gram", "phrase").agg(
        F.count("*").alias("places"), F.min(F.struct("doc_id", "first", "n")).alias("at"))
    dictionary = stored(dictionary, "dictionary")
    again = shared.join(dictionary.where("places > 1").select("gram", "phrase"), ["gram", "phrase"])
    crowded = dictionary.groupBy("gram").agg((F.count("*") > CROWD).alias("crowded"))
    listed = (dictionary.join(crowded, "gram").select("at.doc_id", F.struct("at.first", "at.n", "gram", "crowded").alias("p"))
              .groupBy("doc_id").agg(F.collect_list("p").alias("places")))
    spelled = stored(_spelled(docs.join(listed, "doc_id"), length), "phrases")
    compared = _equal_suffixes(spelled.where("piece IS NOT NULL").groupBy("gram").agg(
        F.collect_list(F.struct("piece", "doc_id", "first")).alias("phrases")).select("phrases"), length)
    suffixes = spelled.where("piece IS NULL").select("gram", "suffix", "doc_id", "first")
    equal = suffixes.groupBy("gram", "suffix").count().where("count > 1").select("gram", "suffix")
    single = suffixes.join(equal, ["gram", "suffix"]).select("doc_id", "first", F.lit(1).alias("n"))
    columns = ["doc_id", "first", "n"]
    return whole.select(columns).unionByName(again.select(columns)).unionByName(compared).unionByName(single)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` that lies in a string of ``length`` bytes found elsewhere too.

    Texts are read as UTF-8, null as empty; strings do not cross documents and are judged on the
    input, so that all copies of a repeated passage go.  Returns one row per input row: doc_id,
    n_bytes, n_removed, n_spans, kept_sha256, kept_bytes (what is left) and spans (the removed
    ranges, end exclusive).  A row without an id takes part in nothing and keeps its text.  Rows
    that share an id are treated as versions of one document: what repeats in one is removed
    from all.  Other columns are not read.
    """
    data = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    found = repeated_ranges(data.where("doc_id IS NOT NULL"), length)
    ranges = found.groupBy("doc_id").agg(F.collect_set(F.struct("first", "n")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row_id, text, starts in zip(batch["doc_id"].to_pylist(), batch["bytes"].to_pylist(), batch["ranges"].to_pylist()):
                spans: list[list[int]] = []
                for a, b in sorted((r["first"], min(r["first"] + r["n"] + length - 1, len(text))) for r in starts or ()):
                    if spans and a <= spans[-1][1]:
                        spans[-1][1] = max(b, spans[-1][1])
                    elif a < b:
                        spans.append([a, b])
                kept, at = [], 0
                for a, b in spans:
                    kept.append(text[at:a])
                    at = b
                left = b"".join([*kept, text[at:]])
                rows.append((row_id, len(text), len(text) - len(left), len(spans), hashlib.sha256(left).hexdigest(), left, spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), out)], schema=out) if rows else pa.RecordBatch.from_pylist([], out)

    out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept_bytes", pa.binary()), ("spans", pa.list_(pa.list_(pa.int32())))])
    return data.join(ranges, "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_bytes binary, spans array<array<int>>")
