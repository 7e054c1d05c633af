"""Packing tokenized examples into fixed-length training sequences.

An example is a vector (tokens, segments, loss-bearing tokens), a sequence a bin with a
limit on each.  The bin whose free room has the largest dot product with the example takes
it, cutting the example where the bin is full.  Bins that are still open at the end of a
task are cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, loss_tokens bigint")
OPEN_BINS = 16
# Where byte-level tokenizers divide a text before merging bytes.
SPLITS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# White space of SPLITS in a long run, without the character that goes with a following word.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_GAP = 10_000
# One token wherever it stands in a text, as the vocabulary defines it.
END_OF_TEXT = "<|endoftext|>"
GAPS = re.compile(f"([{BLANK}]{{{LONG_GAP},}}(?:(?=[{BLANK}][^{BLANK}])|\\Z))")


class Tokenizer:
    """Token ids of texts.  Long runs of white space, too deep for the splitting pattern, are encoded by themselves."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode_words, self.encode_gap = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (SPLITS, r"[\s\S]+"))
        self.end_of_text = np.array([len(ranks)], "<u4")  # the id after those of the merges

    def encode(self, text: str) -> np.ndarray:
        first, *others = text.split(END_OF_TEXT)
        if others:
            return np.concatenate([self.encode(first), *[part for text in others for part in (self.end_of_text, self.encode(text))]])
        if len(text) < LONG_GAP:
            return np.array(self.encode_words(text), "<u4")
        parts = [(self.encode_gap if k % 2 else self.encode_words)(part) for k, part in enumerate(GAPS.split(text))]
        return np.concatenate([np.array(ids, "<u4") for ids in parts])


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    return Tokenizer(path)


class Sequence:
    """An open sequence: free tokens, segments and loss-bearing tokens, and the pieces in it."""

    __slots__ = ("tokens", "segments", "loss", "pieces")

    def __init__(self, tokens: int, segments: int, loss: int):
        self.tokens, self.segments, self.loss, self.pieces = tokens, segments, loss, []


class Packer:
    """Places examples into open sequences under limits on tokens, segments and loss-bearing tokens."""

    def __init__(self, first_sequence: int, max_tokens: int, max_segments: int, max_loss_tokens: int):
        self.limits = max_tokens, max_segments, max_loss_tokens
        self.open: list[Sequence] = []
        self.next_id = first_sequence
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, bare, total in pieces:
            loss = max(start + len(ids) - max(start, bare), 0)
            self.done.append((doc, start, len(ids), zlib.crc32(ids), total, self.next_id, offset, loss, ids))
            offset += len(ids)
        self.next_id += 1

    def _close(self, sequence: Sequence) -> None:
        """Close a sequence; one that is not full is cut into powers of two."""
        self.open.remove(sequence)
        pieces, length = sequence.pieces, self.limits[0] - sequence.tokens
        while length and length < self.limits[0]:
            size, head = 1 << (length.bit_length() - 1), []
            length -= size
            while size:
                doc, start, ids, bare, total = pieces.pop(0)
                head.append((doc, start, ids[:size], bare, total))
                if len(ids) > size:
                    pieces.insert(0, (doc, start + size, ids[size:], bare, total))
                size -= len(head[-1][2])
            self._emit(head)
        if pieces:
            self._emit(pieces)

    def _choose(self, tokens: int, loss: int) -> Sequence:
        """The sequence whose free room has the largest dot product with the example, among those that hold it whole if any."""
        most_tokens, most_segments, most_loss = self.limits
        wants = tokens / most_tokens**2, 1 / most_segments**2, loss / most_loss**2
        best, rank = None, (False, -1.0)
        for s in self.open if tokens < most_tokens else ():
            if s.loss or not loss:
                match = s.tokens >= tokens and s.loss >= loss, s.tokens * wants[0] + s.segments * wants[1] + s.loss * wants[2]
                if match > rank:
                    best, rank = s, match
        if best is None or (not rank[0] and len(self.open) < OPEN_BINS):
            best = Sequence(*self.limits)
            self.open.append(best)
        return best

    def add(self, doc, ids: np.ndarray, bare: int = 0) -> None:
        """Place an example whose first ``bare`` tokens bear no loss."""
        total, start = len(ids), 0
        while start < total:
            chosen = self._choose(total - start, total - max(start, bare))
            end = min(start + chosen.tokens, total, max(start, bare) + chosen.loss)
            chosen.pieces.append((doc, start, ids[start:end], bare, total))
            chosen.tokens -= end - start
            chosen.segments -= 1
            chosen.loss -= max(end - max(start, bare), 0)
            start = end
            if not (chosen.tokens and chosen.segments and chosen.loss):
                self._close(chosen)

    def finish(self) -> None:
        while self.open:
            self._close(self.open[-1])


def pack(examples: DataFrame, tokenizer: str | None = None, max_tokens: int = 1024, max_segments: int = 256,
         max_loss_tokens: int | None = None, end_id: int = 0, with_ids: bool = True, prompt: str | None = None) -> DataFrame:
    """Tokenize and pack ``examples(doc_id, text)``; other columns are not read.

    Tokens of ``text`` and the closing ``end_id`` bear loss; those of the column named by ``prompt``, put
    before them, do not.  Null prompts and texts count as empty, so an example has at least its
    end id.  Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, loss_tokens and, unless ``with_ids`` is off, input_ids.  Sequences hold ``max_tokens`` ids, or a
    power of two where a limit or the end of a task closes them early.  Equal rows are packed
    once each; an empty table gives no pieces.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    most_loss = max_loss_tokens or max_tokens
    rows = examples.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                           *([F.coalesce(prompt, F.lit("")).alias("prompt")] if prompt else []))

    schema = PIECES + ", input_ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_at(path)
        end = np.array([end_id], "<u4")
        packer = Packer(TaskContext.get().partitionId() << 40, max_tokens, max_segments, most_loss)

        def drain() -> pa.RecordBatch:
            *cols, ids = zip(*packer.done)
            packer.done = []
            arrays = [pa.array(c, pa.int64()) for c in cols]
            if with_ids:
                offsets = np.cumsum([0, *map(len, ids)]).astype("int32")
                arrays.append(pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype("int32")))
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256).to_pydict()
                for doc, text, before in zip(part["doc_id"], part["text"], part.get("prompt") or [""] * len(part["text"])):
                    bare = encoder.encode(before)
                    packer.add(doc, np.concatenate([bare, encoder.encode(text), end]), len(bare))
                if packer.done:
                    yield drain()
        packer.finish()
        if packer.done:
            yield drain()

    return rows.mapInArrow(run, schema)
