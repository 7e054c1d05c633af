import os
import random
import re

import numpy as np

from tidemark.llm.components import components
from tidemark.llm.jaccard_join import SIGNED, _in_one_region, linked, near_duplicates, regions


def expected(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    ids = [d for d, _ in rows]
    label, n_links = list(range(len(rows))), [0] * len(rows)
    root = lambda i: i if label[i] == i else root(label[i])
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 10 >= 9 * max(len(a), len(b)) and 100 * len(a & b) >= 90 * len(a | b):
                n_links[i] += 1
                n_links[j] += 1
                label[root(i)] = root(j)
    least = {}
    for i, d in enumerate(ids):
        least[root(i)] = min(d, least.get(root(i), d))
    return sorted((d, len(s), least[root(i)], n) for i, (d, s, n) in enumerate(zip(ids, sets, n_links)))


def check(docs):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_duplicates(docs).collect())) == expected(rows)


def test_odd_rows(spark, odd_docs, no_docs):
    check(odd_docs)
    assert near_duplicates(no_docs).count() == 0


def test_families_around_the_threshold(spark):
    # Invented word lists, edited at random so that similarities spread around 0.9, in sizes from 1 word up.
    rng, texts = random.Random(5), []
    for size in (1, 2, 3, 9, 11, 12, 13, 19, 25, 60, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 20 + 1)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [f"n{rng.randrange(50)}"], [copy[at], "more"]])
            texts.append(" ".join(copy))
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))


def test_recursive_division_finds_all_pairs():
    rng = np.random.default_rng(1)
    bases = [rng.integers(0, 2**63, 100, dtype=np.uint64) for _ in range(12)]
    sets = [np.unique(np.concatenate([rng.choice(bases[i % 12], 96, replace=False), rng.integers(0, 2**63, i % 5, dtype=np.uint64)])) for i in range(240)]
    got = linked(sets, 90)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            assert got[i, j] == (100 * common >= 90 * (len(a) + len(b) - common))


def test_linked_sets_share_a_region_and_a_common_line_makes_none():
    rng = np.random.default_rng(4)
    new = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for percent in (80, 90):
        for size in (*range(1, 40), 100, 333, 1000):
            for _ in range(20):
                a = np.unique(new(size))
                kept = rng.choice(a, rng.integers(size * percent // 100, size + 1), replace=False)
                b = np.unique(np.concatenate([kept, new(rng.integers(0, size // 5 + 1))]))
                common = len(np.intersect1d(a, b))
                if 100 * common >= percent * (len(a) + len(b) - common):
                    assert len(np.intersect1d(regions(a, percent), regions(b, percent)))
    line = new(12)
    keys = [regions(np.unique(np.concatenate([line, new(240)])), 80) for _ in range(300)]
    assert len(np.unique(np.concatenate(keys))) > 0.995 * sum(map(len, keys))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(101)} | {(500, 500), (501, 500)}


def test_documents_table(spark, sf001):
    check(spark.read.parquet(os.path.join(sf001, "documents.parquet")))


def test_regions_are_shuffled_once(spark):
    signed = spark.createDataFrame([(1, 5, 30, [7, 8]), (2, 5, 10, [8, 9]), (3, 5, 20, [8]), (4, 0, None, []), (5, 5, 10, [8, 9])], SIGNED)
    links = _in_one_region(signed)
    assert sorted(map(tuple, links.collect())) == [(20, 10), (30, 10)]
    assert links._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert links._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1
