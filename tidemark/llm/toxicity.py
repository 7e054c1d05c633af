"""Toxicity scores that see through obfuscated spelling.

Disguised words ("1d10t", "i d i o t", "idiooot") are decoded as a noisy channel: every
character opens a lattice of letters that it may stand for, repeated letters may be dropped,
and the Viterbi path that a character language model likes best is the restored word.  The
language model counts the words of the whole corpus.  Restored words and their stems are then
weighed by how often labelled training texts with them are toxic.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import stored

ALPHABET = "^abcdefghijklmnopqrstuvwxyz$"
# What a character may stand for besides itself.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
DISGUISE_COST, DROP_COST = 0.5, 0.2
TRAINING_ROWS = 40_000  # labelled texts that the weights are learned from at most
CACHED_WORDS = 1_000_000
CHANCE = 1e-6  # greatest odds that a stem's counts are chance
STEMS = range(3, 8)

_SUSPECT = re.compile(r"[0-9@$!|+(*]|(.)\1\1")
_SPACED = re.compile(r"(?:(?<=\s)|^)(?:\S[ ._-]+){2,}\S(?=\s|$)")
_ROW = re.compile(r"([*$@|+!])\1\1+$|!+$")
_EDGES = " \t\r\n.,;:?\"'()[]{}<>#%&-_/\\"


def plain(word: str) -> str:
    """Lower case without accents."""
    return word if word.isascii() else "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def bare(word: str) -> str:
    """A word without punctuation around it and without rows of symbols at its end."""
    return _ROW.sub("", word.strip(_EDGES)).strip(_EDGES)


class Restorer:
    """Decodes disguised words with a character trigram model."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()

    def restore(self, word: str) -> str:
        """The most likely letters behind a word; words without disguise come back as they are."""
        if not _SUSPECT.search(word) or not any(c.isalpha() for c in word):
            return word
        word = plain(word)
        best = {(0, 0): (0.0, "")}  # last two letters: cost and letters so far
        stretched = {i for m in re.finditer(r"(.)\1\1+", word) for i in range(m.start() + 1, m.end())}
        for i, c in enumerate([*word, ""]):
            if not c:
                options = [(len(ALPHABET) - 1, 0.0)]
            else:
                options = [(ALPHABET.index(c), 0.0)] if "a" <= c <= "z" else []
                options += [(ALPHABET.index(x), DISGUISE_COST) for x in DISGUISES.get(c, "")]
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, letters) in best.items():
                if i in stretched or not options:
                    if (a, b) not in step or cost + DROP_COST < step[a, b][0]:
                        step[a, b] = (cost + DROP_COST, letters)
                for x, extra in options:
                    total = cost + extra + self.costs[a][b][x]
                    if (b, x) not in step or total < step[b, x][0]:
                        step[b, x] = (total, letters + ALPHABET[x])
            best = step
        return min(best.values())[1].rstrip("$")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, with spelled-out ones ("i d i o t") also in one piece."""
    lower = text.lower()
    found = set(lower.split())
    found.update(re.sub(r"[ ._-]+", "", m[0]) for m in _SPACED.finditer(lower))
    return found


def stems(word: str, restorer: Restorer) -> set[str]:
    restored = restorer.restore(bare(word))
    return {restored + "."} | {restored[:k] for k in STEMS if len(restored) >= k} if len(restored) > 2 else set()


def language_model(docs: DataFrame) -> Restorer:
    """Character trigram model of the words of all ``docs``; its table has a fixed size."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                count.update((text or "").lower().split())
            letters = [(w, n) for w, n in count.items() if w.isalpha() and len(w) < 30]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in letters], pa.string()), pa.array([n for _, n in letters], pa.int64())], ["word", "n"])

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {c: i for i, c in enumerate(ALPHABET)}
        table: Counter[tuple[int, int, int]] = Counter()
        for batch in batches:
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                codes = [0, 0, *(index[c] for c in plain(word) if "a" <= c <= "z"), len(ALPHABET) - 1]
                weight = 1 + math.log(n)  # common words do not drown the others
                for gram in zip(codes, codes[1:], codes[2:]):
                    table[gram] += weight
        grams = np.array(list(table), np.int32).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([*(pa.array(grams[:, k]) for k in range(3)), pa.array(list(table.values()), pa.float64())], ["a", "b", "c", "n"])

    words = docs.select("text").mapInArrow(count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    grams = words.mapInArrow(count_letters, "a int, b int, c int, n double").groupBy("a", "b", "c").agg(F.sum("n").alias("n"))
    size = len(ALPHABET)
    counts = np.full((size, size, size), 0.01)
    for row in grams.collect():  # at most size ** 3 rows
        counts[row.a, row.b, row.c] += row.n
    return Restorer(-np.log(counts / counts.sum(axis=2, keepdims=True)))


def learn(docs: DataFrame, labels: DataFrame, restorer: Restorer) -> dict[str, float]:
    """Probability that a text is toxic, for stems that point to it beyond chance.

    Reads at most ``TRAINING_ROWS`` rows of ``labels(doc_id, toxic)``, chosen by a hash of the id; equal texts
    count once, as toxic if one of them is.  A stem counts if nine in ten texts with it are toxic and texts
    drawn regardless of it would give as many toxic ones with odds of ``CHANCE`` at most, however few they are.
    """
    rows = (labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic: Counter[str] = Counter()
            clean: Counter[str] = Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = {s for w in words_of(text or "") for s in stems(w, restorer)}
                (toxic if label else clean).update(found | {""})
            names = list(toxic | clean)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[s] for s in names], pa.int64()),
                                              pa.array([clean[s] for s in names], pa.int64())], ["stem", "toxic", "clean"])

    texts = docs.join(F.broadcast(rows), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    counted = stored(texts.mapInArrow(count, "stem string, toxic bigint, clean bigint")
                     .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stems")
    everything = counted.where("stem = ''").first()
    if not everything or not everything.toxic or not everything.clean:
        base = 0.5
    else:
        base = everything.toxic / (everything.toxic + everything.clean)
    # Chernoff's bound on drawing this many toxic texts.
    n = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / n
    clean_part = F.when(F.col("clean") > 0, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    telling = counted.where("stem <> '' AND toxic > 9 * clean").where(n * (share * F.log(share / base) + clean_part) >= -math.log(CHANCE))
    return {r.stem: (r.toxic + base) / (r.toxic + r.clean + 1) for r in telling.toLocalIterator()}


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score ``docs(doc_id, text)``; other columns are not read.

    Learns from the labelled rows whose crc32 of the id is not 1 modulo 3 and holds the others out.  Returns
    one row per input row: doc_id, held_out, score (the probability given the most telling word), predicted
    and evidence (the restored words behind it).  Null and empty texts have the score of a text
    without any telling word; without labels that is every text.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1
    texts = docs.select("doc_id", "text")
    restorer = language_model(texts)
    model = learn(texts, labels.where(~fold), restorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}

        def weigh(word: str) -> float:
            value = max((model.get(s, 0.0) for s in stems(word, restorer)), default=0.0)
            if len(known) < CACHED_WORDS:
                known[word] = value
            return value

        for batch in batches:
            scores, evidence = [], []
            for text in batch["text"].to_pylist():
                telling = {w: p for w in words_of(text or "") if (p := known[w] if w in known else weigh(w))}
                # Further telling words bring the score nearer to that of the strongest one.
                scores.append(max(telling.values()) * (1 - 0.05 / len(telling)) if telling else 0.02)
                evidence.append(sorted({restorer.restore(bare(w)) for w in telling}))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64()),
                                              pa.array([int(s >= threshold) for s in scores], pa.int32()), pa.array(evidence, pa.list_(pa.string()))],
                                             ["doc_id", "held_out", "score", "predicted", "evidence"])

    return docs.select(F.col("doc_id").cast("bigint"), fold.alias("held_out"), "text").mapInArrow(
        run, "doc_id bigint, held_out boolean, score double, predicted int, evidence array<string>")
