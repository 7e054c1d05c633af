import hashlib
import random

import numpy as np

from tests.llm.conftest import ODD_TEXTS
from tidemark.llm.periodic_runs import find_runs, periodic_runs


def brute_force(words):
    """Every run by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 6)):
            unit = [rng.randint(0, rng.choice([1, 2, 30])) for _ in range(rng.randint(1, 30))]
            words += (unit * rng.randint(1, 40))[:rng.randint(1, 200)]
        assert periodic_runs(np.array(words, np.int64)) == brute_force(words), words


def test_nested_periods():
    inner = [1] * 30 + [2]
    words = inner * 4 + [3]
    assert periodic_runs(np.array(words * 3)) == brute_force(words * 3)


def test_one_word_for_a_very_long_text_takes_no_quadratic_time():
    assert periodic_runs(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]


def test_every_document_gets_one_row(spark, odd_docs, no_docs):
    assert find_runs(no_docs).count() == 0
    rows = find_runs(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == len(ODD_TEXTS) + 2
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        if r.doc_id == 99:  # one word 60,000 times
            assert (r.start, r.length, r.period, r.exponent_milli) == (0, 60_000, 1, 60_000_000) and r.collapsed_text == "lang"
            continue
        runs = brute_force(words)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert r.n_runs == len(runs) and r.collapsed_text == b" ".join(kept).decode()
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
