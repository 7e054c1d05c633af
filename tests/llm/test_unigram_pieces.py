import math
import os
import zlib

import numpy as np
import pytest

from tidemark.llm import queries
from tidemark.llm.unigram_pieces import SPACE, PieceModel, WordEncoder, encode


@pytest.fixture(scope="module")
def model():
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def best_score(model, data):
    """Highest score of any division, by trying every piece at every place."""
    scores = {model.bytes[i]: model.scores[i] for i in model.trie.value if i >= 0}
    best = [0.0] + [-math.inf] * len(data)
    for end in range(1, len(data) + 1):
        best[end] = max([best[end - 1] + model.byte_score] + [best[s] + scores[data[s:end]] for s in range(end) if data[s:end] in scores])
    return best[-1]


def test_divisions_are_the_best(model):
    single = set(model.byte_ids)
    for text in ("the cat", "Donaudampfschiff", "éçà ñandú", "a  b   c", "x" * 40, "日本語 \U0001f600 ok"):
        ids = WordEncoder(model).encode([text])[0].tolist()
        got = sum(model.byte_score if i in single else model.scores[i] for i in ids)
        assert got == pytest.approx(best_score(model, (SPACE + text.replace(" ", SPACE)).encode()))


def test_texts_come_back(spark, sf001, odd_docs, no_docs):
    assert encode(no_docs).count() == 0
    marked = spark.createDataFrame([(1, f"a{SPACE}b {SPACE} c"), (2, " lead and trail  "), (3, SPACE), (4, "<0x41> <s>")], "doc_id int, text string")
    for docs in (marked, odd_docs, spark.read.parquet(os.path.join(sf001, "documents.parquet"))):
        rows = encode(docs).collect()
        assert len(rows) == docs.count() and all(r.restored and r.n_pieces == len(r.pieces) for r in rows)


def test_words_together_and_alone_agree(model):
    words = [w.encode() for w in ("", "a", SPACE, "_of", f"{SPACE}information", "\0\0", "ßéñ日本", "zq" * 20, "\U0001f600")]
    assert model._encode_together(words) == [model._encode_one(w) for w in words]


def test_the_query_returns_the_pieces(spark, model, tmp_path):
    texts = {1: "the cat sat", 2: "", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.unigram_pieces(spark, str(tmp_path)).collect():
        assert model.decode(r.pieces) == (texts[r.doc_id] or "")
        assert zlib.crc32(np.array(r.pieces, "<u4").tobytes()) == r.ids_crc32
