import hashlib
import os
import re
from collections import defaultdict

from tidemark.llm.digest_index import deduplicate, new_index


def check(spark, docs):
    groups = defaultdict(list)
    rows = docs.select("doc_id", "text").collect()
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    expected = sorted((d, min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
                      for t, ids in groups.items() for d in ids)
    assert sorted(map(tuple, deduplicate(docs, new_index(spark)).collect())) == expected


def test_matches_brute_force(spark, sf001, odd_docs, no_docs):
    check(spark, odd_docs)
    check(spark, no_docs)
    check(spark, spark.read.parquet(os.path.join(sf001, "documents.parquet")))


def test_later_batches_meet_the_index(spark):
    index = new_index(spark)
    batch = lambda rows: spark.createDataFrame(rows, "doc_id int, text string")
    deduplicate(batch([(5, "a b"), (6, "c")]), index).collect()
    later = {r.doc_id: r for r in deduplicate(batch([(1, "a  b"), (2, "new"), (3, "new")]), index).collect()}
    assert (later[1].keep_id, later[1].kept) == (5, False)
    assert later[2].kept and not later[3].kept
    assert spark.table(index).count() == 3
