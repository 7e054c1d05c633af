import os
import zlib

from tidemark.llm.toxicity import language_model, score


def test_held_out_rows_are_told_apart(spark, sf001):
    tables = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    # Texts of poor quality carry labels that nothing in them explains.
    toxic, clean = ([r.predicted for r in rows if r.held_out and r.quality and r.toxic == x] for x in (1, 0))
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_disguised_words_are_restored(spark, sf001):
    restorer = language_model(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    for disguised, word in {"1d10t": "idiot", "idiooooot": "idiot", "st0pp3d": "stopped", "cl0wn": "clown", "w0rthle$$": "worthless", "there": "there"}.items():
        assert restorer.restore(disguised) == word


def test_odd_rows(spark, odd_docs, no_docs):
    # Insults spelled in ways made up for the test.
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(1000, 1400)], "doc_id int, t boolean").selectExpr("doc_id", "int(t) AS toxic")
    texts = [(i, f"you are an idiot {i}" if i % 4 == 0 else f"you are a friend of mine {i}") for i in range(1000, 1400)]
    texts += [(1, "you 1d10t"), (2, "what an i d i o t"), (3, "a friend"), (4, None), (5, "")]
    got = {r.doc_id: r.predicted for r in score(spark.createDataFrame(texts, "doc_id int, text string"), labels).collect()}
    assert [got[i] for i in range(1, 6)] == [1, 1, 0, 0, 0]
    assert score(odd_docs, labels).count() == odd_docs.count()
    assert score(no_docs, labels.limit(0)).count() == 0


def test_rare_toxic_words_are_found(spark):
    # Sixty words made up for the test, each in about one toxic text in sixty.
    bad = [f"{a}{b}{c}orpu" for a in "bdfgk" for b in "aeiu" for c in "xzv"]
    texts = [(i, f"note {i} says {bad[i * 7 % 60]} to everyone" if i % 4 == 0 else f"note {i} says hello to everyone") for i in range(8000)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id int, toxic int")
    rows = [r for r in score(spark.createDataFrame(texts, "doc_id int, text string"), labels).collect() if r.held_out]
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in rows)
