import os
import random
import re

import numpy as np
import xxhash

from tidemark.llm.components import components
from tidemark.llm.fingerprint_links import covering_masks, links, near_duplicates, signed


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """The smallest member of each value's group, by comparing all values."""
    values = np.array(sorted(values), np.int64)
    group = {}
    for v in values.tolist():
        todo = [] if v in group else [v]
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = v
                todo += values[np.bitwise_count((values ^ at).view(np.uint64)) <= 4].tolist()
    return group


def test_masks_cover_every_pair_within_the_radius():
    rng, masks = random.Random(1), covering_masks(4)
    assert len(masks) == 31 and min(m.bit_count() for m in masks) >= 32
    for _ in range(20_000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(difference & m == 0 for m in masks)


def test_crowded_and_sparse_buckets_give_the_same_groups(spark):
    rng = random.Random(2)
    values = set()
    for centre in [rng.getrandbits(64) for _ in range(8)]:
        values |= {signed(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7)))) for _ in range(60)}
    entries = spark.createDataFrame([(v,) for v in values], "bits bigint")
    expected = plain_components(values)
    assert 8 < len(set(expected.values())) < len(values)
    for dense in (4096, 10, 1):
        found = {r.node: r.component for r in components(links(entries, dense=dense)).collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_documents_match_brute_force(spark, sf001, odd_docs, no_docs):
    assert near_duplicates(no_docs).count() == 0
    for docs in (odd_docs, spark.read.parquet(os.path.join(sf001, "documents.parquet"))):
        texts = [(r.doc_id, signed(plain_fingerprint(r.text))) for r in docs.collect()]
        group = plain_components({bits for _, bits in texts})
        least = {}
        for doc, bits in texts:
            least[group[bits]] = min(doc, least.get(group[bits], doc))
        got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicates(docs).collect())
        assert got == sorted((doc, f"{bits % 2**64:016x}", least[group[bits]]) for doc, bits in texts)


def test_rows_without_an_id_take_part(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "A B C D E"), (None, "other words")], "doc_id bigint, text string")
    assert sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str) == [(7, 7), (None, 7), (None, None)]
