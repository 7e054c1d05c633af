import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stages_hand_documents_on(spark, sf001, tables):
    folder = os.path.join(os.path.dirname(sf001), tables)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.dtypes == columns and 0.5 * before < len(set(ids)) == len(ids) <= before, name
        assert not docs.where("n_chars <> length(text)").count()
        before = len(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_copies_of_80_percent_similarity_are_near_duplicates(spark):
    # Invented words; the changed one spoils five of 60 shingles in each text, which leaves a similarity of 0.85.
    words = [f"w{i}" for i in range(64)]
    texts = [(1, " ".join(words)), (2, " ".join([*words[:30], "changed", *words[31:]])), (3, " ".join(f"v{i}" for i in range(64)))]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {1, 3}
