"""Encoding and decoding text with a vocabulary of scored pieces.

A text is cut into the pieces with the highest sum of log scores (Viterbi), which are found by
walking a double-array trie over its UTF-8 bytes.  Bytes that no piece covers become byte
pieces.  Spaces are written as a marker character, so that joining the pieces restores the text.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 1_000_000
BYTE_PENALTY = 10.0
NO_BYTE = 256
LONG_WORD = 48  # bytes; longer words go through the Viterbi steps alone
GROUP = 10_000  # words that go through them together


class DoubleArray:
    """A trie in two arrays: node ``s`` has child ``base[s] + byte + 1`` if ``check`` names ``s`` there."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for b in key:
                node = node.setdefault(b, {})
            node[-1] = value
        size = 1 << 16
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        free, queue = 1, [(0, tree)]
        for slot, node in queue:
            self.value[slot] = node.get(-1, -1)
            labels = sorted(b for b in node if b >= 0)
            if not labels:
                continue
            while self.check[free] >= 0:
                free += 1
            start = first = max(free - labels[0] - 1, 0)
            while True:
                while start + 257 >= len(self.check):
                    self.base += [0] * size
                    self.check += [-1] * size
                    self.value += [-1] * size
                if all(self.check[start + b + 1] < 0 for b in labels):
                    break
                start += 1
            if start > first + 64:  # few holes are left before here; do not search them again
                free = start
            self.base[slot] = start
            for b in labels:
                self.check[start + b + 1] = slot
                queue.append((start + b + 1, node[b]))
        self.arrays = tuple(np.array(x, np.int32) for x in (self.base, self.check, self.value))


class PieceModel:
    """Pieces with log scores, read from a vocabulary file."""

    def __init__(self, path: str):
        import sentencepiece

        file = sentencepiece.SentencePieceProcessor(model_file=path)
        n = file.get_piece_size()
        pieces = [file.id_to_piece(i) for i in range(n)]
        self.byte_ids = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        normal = [i for i in range(n) if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        scores = [file.get_score(i) for i in range(n)]
        if min(scores[i] for i in normal) < -1000:  # ranks of merges: turned into log shares by Zipf's law
            scores = [-math.log(1 - s) - math.log(math.log(n)) for s in scores]
        self.scores = scores
        self.byte_score = min(scores[i] for i in normal) - BYTE_PENALTY
        self.trie = DoubleArray({pieces[i].encode(): i for i in normal})
        self.bytes = [p.encode() for p in pieces]
        self.plain = [p.replace(SPACE, " ").encode() for p in pieces]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = self.plain[i] = bytes([b])
        self.score_of, self.byte_of = np.array(scores), np.array(self.byte_ids, np.int32)
        marks = [p.lstrip(SPACE) for p in pieces]
        self.splits = not any(SPACE in m for m in marks)  # no piece runs from a word into the next space

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word, as little-endian unsigned 32-bit ids; spaces in words are markers."""
        out = [b"" if len(w) <= LONG_WORD else self._encode_one(w) for w in words]
        short = [k for k, w in enumerate(words) if len(w) <= LONG_WORD]
        for at in range(0, len(short), GROUP):
            group = short[at:at + GROUP]
            for k, ids in zip(group, self._encode_together([words[k] for k in group])):
                out[k] = ids
        return out

    def _encode_one(self, data: bytes) -> bytes:
        base, check, value, scores, n = self.trie.base, self.trie.check, self.trie.value, self.scores, len(data)
        best, last, start = [0.0] + [-math.inf] * n, [0] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here, node, j = best[i], 0, i
            if here + self.byte_score > best[i + 1]:
                best[i + 1], last[i + 1], start[i + 1] = here + self.byte_score, self.byte_ids[data[i]], i
            while j < n:
                child = base[node] + data[j] + 1
                if check[child] != node:
                    break
                node, j = child, j + 1
                piece = value[node]
                if piece >= 0 and here + scores[piece] > best[j]:
                    best[j], last[j], start[j] = here + scores[piece], piece, i
        ids = []
        while n:
            ids.append(last[n])
            n = start[n]
        return np.array(ids[::-1], "<u4").tobytes()

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        base, check, value = self.trie.arrays
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int32)
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths + 1) - 1
        text[ends] = NO_BYTE
        offset = np.arange(len(text)) - np.repeat(ends - lengths, lengths + 1)

        at = np.flatnonzero(text != NO_BYTE)
        found = [(at, at + 1, self.byte_of[text[at]], np.full(len(at), self.byte_score))]
        node, depth = np.zeros(len(at), np.int32), 0
        while len(at):
            child = base[node] + text[at + depth] + 1
            held = check[child] == node
            at, node, depth = at[held], child[held], depth + 1
            piece = value[node]
            whole = piece >= 0
            found.append((at[whole], at[whole] + depth, piece[whole], self.score_of[piece[whole]]))
        start, end, piece, score = map(np.concatenate, zip(*found))

        # A step takes the pieces of one length (or kind) that start at one offset: no two of them end at one place.
        kind = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        order = np.lexsort((kind, offset[start]))
        start, end, piece, score = start[order], end[order], piece[order], score[order]
        step = offset[start] * len(found) + kind[order]
        best = np.where(offset == 0, 0.0, -np.inf)
        last, back = np.zeros(len(text), np.int32), np.zeros(len(text), np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(step)]
        for low, high in zip(cuts, cuts[1:]):
            s, e = start[low:high], end[low:high]
            total = best[s] + score[low:high]
            better = np.flatnonzero(total > best[e])
            e = e[better]
            best[e], last[e], back[e] = total[better], piece[low:high][better], s[better]

        on_path, at = np.zeros(len(text), bool), ends[lengths > 0]
        while len(at):
            on_path[at] = True
            at = back[at]
            at = at[offset[at] > 0]
        ids = last[on_path].astype("<u4").tobytes()
        stops = (4 * np.cumsum(on_path)[ends]).tolist()
        return [ids[low:high] for low, high in zip([0, *stops], stops)]

    def decode(self, ids: list[int]) -> str:
        """The text of pieces; a marker written as bytes is a character of the text, not a space."""
        return b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace")[1:]


class WordEncoder:
    """Encodes texts word by word and remembers the words."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def _chunks(self, text: str) -> list[str | None]:
        """Parts that no piece runs across, each with the markers before it; None is a marker character of the text."""
        out, gap = [], SPACE
        for k, part in enumerate(text.split(SPACE)):
            if k:
                out.append(None)
            for word in part.split(" ") if self.model.splits else [part.replace(" ", SPACE)]:
                if word:  # runs of spaces go with the next word
                    out.append(gap + word)
                    gap = ""
                gap += SPACE
            if len(gap) > 1:
                out.append(gap[1:])
            gap = ""
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, chunks = self.known, [self._chunks(text) for text in texts]
        known[None] = np.array([self.model.byte_ids[b] for b in SPACE.encode()], "<u4").tobytes()
        fresh = list({c for parts in chunks for c in parts if c not in known})
        known.update(zip(fresh, self.model.encode([c.encode() for c in fresh])))
        return [np.frombuffer(b"".join(map(known.__getitem__, parts)), "<u4") for parts in chunks]


@lru_cache(maxsize=1)
def encoder_at(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once in each Python worker."""
    return WordEncoder(PieceModel(path))


def encode(docs: DataFrame, model: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and decode the pieces again; other columns are not read.

    Returns one row per input row: doc_id, n_pieces, n_byte_pieces, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), restored (whether decoding gives the text back) and, unless ``with_ids``
    is off, pieces.  Null counts as empty, and an empty text has one marker for its start.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    columns = "doc_id bigint, n_pieces bigint, n_byte_pieces bigint, ids_crc32 bigint, restored boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_at(path)
        model = encoder.model
        is_byte = np.zeros(len(model.bytes), bool)
        is_byte[model.byte_ids] = True
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = [text or "" for text in batch["text"].to_pylist()]
                ids_of = encoder.encode(texts)
                arrays = [batch["doc_id"], pa.array(map(len, ids_of), pa.int64()), pa.array([int(is_byte[ids].sum()) for ids in ids_of], pa.int64()),
                          pa.array(map(zlib.crc32, ids_of), pa.int64()),
                          pa.array([model.decode(ids.tolist()) == text for ids, text in zip(ids_of, texts)], pa.bool_())]
                if with_ids:
                    arrays.append(pa.array([ids.astype("int32") for ids in ids_of], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_pieces", "n_byte_pieces", "ids_crc32", "restored"] + ["pieces"] * with_ids)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, columns + ", pieces array<int>" * with_ids)
