import hashlib
import os
from collections import Counter

import pytest

from tidemark.llm import repeated_bytes
from tidemark.llm.repeated_bytes import remove_repeats


def expected(rows, length):
    count = Counter()
    for _, t in rows:
        count.update(t[i:i + length] for i in range(len(t) - length + 1))
    for doc, t in rows:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()


def check(docs, length=200):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    got = [tuple(r)[:5] for r in remove_repeats(docs, length).collect()]
    assert sorted(got) == sorted(expected(rows, length))


def test_matches_brute_force(spark, odd_docs, no_docs):
    check(odd_docs.where("length(text) < 100000 OR text IS NULL"))
    assert remove_repeats(no_docs).count() == 0


@pytest.mark.parametrize("length, crowd", [(40, 20_000), (64, 20_000), (64, 1)])
def test_borders_of_matches(spark, length, crowd, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    # Passages cut from one invented text at uneven places, joined with others, and periodic runs.
    base = " ".join(f"w{i * 7919 % 1000}" for i in range(300))
    texts = [base[i:i + 90 + i % 37] + f" {i} " + base[500 - i:560 + i % 50] for i in range(0, 400, 13)]
    texts += ["ab" * 70, "a" * 150, "xyz" * 50, base[100:100 + length], base[100:99 + length]]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), length)


def test_documents_table(spark, sf001):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id < 500"))
