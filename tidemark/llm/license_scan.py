"""Finding licence mentions with ordered signature rules.

A rule runs only on texts that hold one of its keywords.  Of overlapping finds, one that lies
inside the place of a higher rule, or of a longer find of an equal rule, is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_rules import Rule, rules

# Plain phrases that are always reported, whatever the rules find around them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normalised(text: str | None) -> bytes:
    """Lower-case words, separated and surrounded by single spaces."""
    return b" " + b" ".join((text or "").encode().translate(_WORD_BYTES).split()) + b" "


def word_numbers(words: bytes, places: list[int]) -> list[int]:
    """The numbers of the words that hold or start at ``places`` of normalised text."""
    if not places:
        return []
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    return (np.searchsorted(spaces, places) - 1).tolist()


class Scanner:
    def __init__(self) -> None:
        self.rules = rules()
        self.compiled: dict[Rule, re.Pattern] = {}
        self.keywords = sorted({k for r in self.rules for k in r.keywords})

    def phrases(self, words: bytes) -> list[tuple[int, str]]:
        """(place, label) of every place where a phrase stands; places count characters."""
        found = []
        for phrase, label in PHRASES.items():
            needle = b" " + phrase.encode() + b" "
            at = words.find(needle)
            while at >= 0:
                found.append((at + 1, label))
                at = words.find(needle, at + 1)
        return found

    def detections(self, words: bytes) -> list[tuple[int, int, Rule]]:
        """(start, end, rule) of the finds that no better one contains."""
        held = {k for k in self.keywords if k in words}
        found = []
        for rule in self.rules if held else ():
            if not held.isdisjoint(rule.keywords):
                pattern = self.compiled.get(rule) or self.compiled.setdefault(rule, re.compile(rb"(?<= )(?:" + rule.pattern + rb")(?= )"))
                found += [(m.start(), m.end(), rule) for m in pattern.finditer(words)]
        kept: list[tuple[int, int, Rule]] = []
        furthest: dict[int, int] = {}
        for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], -f[2].priority)):
            # Sorted by start, an earlier find contains this one exactly if it reaches as far.
            if not any(p >= rule.priority and reach >= end for p, reach in furthest.items()):
                kept.append((start, end, rule))
            furthest[rule.priority] = max(furthest.get(rule.priority, 0), end)
        return kept


SCANNED = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
           "labels string, score double, detections array<struct<label string, first_word bigint, last_word bigint>>")


def scan(docs: DataFrame) -> DataFrame:
    """Scan ``docs(doc_id, text)``; other columns are not read.

    Returns one row per input row: n_words; n_base, first_word and last_word, the number of places
    of the plain phrases and their smallest and largest start; base_labels of the phrases; labels of
    phrases and rules; score, the confidence that the text states a licence; and detections with
    their word positions.  A null text counts as empty and has no finds;
    the work for a very long one grows with its length.
    """
    columns = [c.split()[0] for c in SCANNED.split(", detections")[0].split(", ")] + ["detections"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = normalised(text)
                base, found = scanner.phrases(words), scanner.detections(words)
                own = {label for _, label in base}
                places = word_numbers(words, [at for at, _ in base])
                firsts, lasts = word_numbers(words, [a for a, *_ in found]), word_numbers(words, [b - 1 for _, b, _ in found])
                score = max([r.confidence for *_, r in found] + [0.6] * bool(base), default=0.0)
                out.append((
                    doc, len(words.split()), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(own)),
                    ",".join(sorted(own | {r.label for *_, r in found})), score,
                    [{"label": r.label, "first_word": a, "last_word": b} for a, b, (*_, r) in zip(firsts, lasts, found)]))
            place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(place)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], columns)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCANNED)
