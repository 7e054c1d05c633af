import os
import re
import time

from tidemark.llm.license_rules import rules
from tidemark.llm.license_scan import PHRASES, scan


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_brute_force(spark, sf001, odd_docs, no_docs):
    assert scan(no_docs).count() == 0
    for docs in (odd_docs, spark.read.parquet(os.path.join(sf001, "documents.parquet"))):
        texts = {r.doc_id: r.text for r in docs.collect()}
        rows = scan(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert tuple(r)[1:6] == expected(texts[r.doc_id])
            assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_rules_resolve_overlaps(spark):
    texts = {
        "This file is licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted": "bsd",
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for terms": "cc-by-nc-sa",
        "published under CC BY-SA 4.0": "cc-by,cc-by-sa",
        "Submit a license plate to the exit lane.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.labels for r in scan(docs).collect()} == dict(enumerate(texts.values()))
    assert len(rules()) > 250


def test_very_long_texts_take_no_quadratic_time(spark):
    text = "under the MIT License or the Apache License, Version 2.0, " * 90_000  # 5 MB
    start = time.time()
    row = scan(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_base, row.first_word, row.last_word) == (180_000, 2, 11 * 89_999 + 6) and time.time() - start < 60
