import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from tidemark.llm.importance_sampling import KEY, key_at, resample


def expected(docs, target):
    """Weight, score and rank of every document, from the definition."""

    def buckets(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]

    held = [(doc, buckets(text)) for doc, text in docs]
    s, t = Counter(b for _, bs in held for b in bs), Counter(b for text in target for b in buckets(text))
    total_s, total_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in s}
    rows = []
    for doc, bs in held:
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = order[:len(order) * 10 // 100]
    return sorted([(*r, i + 1) for i, r in enumerate(drawn)] + [(*r, None) for r in rows if r not in set(drawn)], key=str)


def test_draw_matches_the_definition(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    target = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert sum(r[4] is not None for r in want) > 50
    for few in (10_000, 1):
        assert sorted(map(tuple, resample(docs, target, block=64, few=few).collect()), key=str) == want


def test_any_key_is_found_exactly(spark):
    rng = random.Random(3)
    keys = [(rng.randint(-3, 3), rng.randint(0, 9), row) for row in range(2000)]
    table = spark.createDataFrame(keys, [*KEY]).repartition(7)
    keys.sort()
    for rank in (1, 2, 777, 1999, 2000):
        assert key_at(table, rank, block=50, few=1) == keys[rank - 1]


def test_odd_rows(spark, odd_docs, no_docs):
    assert resample(no_docs, no_docs).count() == 0
    rows = resample(odd_docs, no_docs, percent=100).collect()
    assert len(rows) == odd_docs.count()
    ranked = sorted(r["rank"] for r in rows if r["rank"])
    assert ranked == list(range(1, len(ranked) + 1)) and len(ranked) == sum(r.n_features >= 20 for r in rows)
    assert all(r.weight == 0 for r in rows if r.n_features == 0)


def test_repeated_rows_and_missing_ids_are_drawn_each(spark):
    docs = spark.createDataFrame([(i, "word " * 25) for i in (5, 5, None, None)], "doc_id bigint, text string")
    rows = resample(docs, docs, percent=75).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
