import os
import zlib
from collections import defaultdict

import numpy as np

from tidemark.llm.packing import pack


def check(docs, pieces, limit=1024):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = defaultdict(set), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(p.input_ids, "<u4").tobytes())
        by_doc[p.doc_id].add((p.start, tuple(p.input_ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        got = [0] * len(ids)
        for start, part in by_doc[doc]:
            got[start:start + len(part)] = part
        assert got == ids, doc
    padding = tokens = 0
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit
        padding += 0 if end & (end - 1) == 0 else limit - end
        tokens += end
    assert padding <= 0.001 * tokens


def test_every_token_lies_in_one_piece(spark, sf001, odd_docs, no_docs):
    assert pack(no_docs).count() == 0
    check(odd_docs, pack(odd_docs).collect())
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    check(docs, pack(docs).collect())


def test_long_white_space(spark):
    blanks = (" " * 12_000, " \n" * 6_000, "\u3000\x1c" * 6_000, "\t" * 12_000 + " ")
    docs = spark.createDataFrame([(i, f"{before}{blank}{after}") for i, (blank, before, after) in enumerate(
        (blank, before, after) for blank in blanks for before in ("", "a", "!") for after in ("", "b", "'s", "7"))], "doc_id int, text string")
    check(docs, pack(docs).collect())
    longest = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id int, text string")
    assert pack(longest, with_ids=False).count() > 1


def test_end_of_text_is_one_token_and_other_columns_are_not_read(spark):
    end = "<|endoftext|>"
    texts = [end, f"a{end}b", f"a {end} b", f"{end}{end}", f" {end}\n\n{end[:-1]}", f"{' ' * 12_000}{end}{' ' * 12_000}x", "plain"]
    docs = spark.createDataFrame([(i, t, "not read") for i, t in enumerate(texts)], "doc_id int, text string, prompt string")
    check(docs, pack(docs).collect())


def test_limits_hold_together(spark):
    # Short chat examples made up for the test; only answers bear loss.
    chats = spark.createDataFrame([(i, f"answer {i} " * (i % 9), "question " * (i % 40)) for i in range(300)],
                                  "doc_id int, text string, prompt string").coalesce(1)
    per = defaultdict(lambda: [0, 0, 0])
    for p in pack(chats, max_tokens=128, max_segments=6, max_loss_tokens=64, prompt="prompt").collect():
        for k, v in enumerate((p.length, 1, p.loss_tokens)):
            per[p.sequence_id][k] += v
    assert all(t <= 128 and s <= 7 and x <= 64 for t, s, x in per.values())
    assert sum(x for _, _, x in per.values()) > 300
