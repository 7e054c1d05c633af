"""Finding stretches of text that repeat themselves with a fixed period.

A diagonal holds the places that equal the place a fixed number of words, the lag, before
them.  The words are read in order: each one's nearest earlier occurrence names a lag, which
either lengthens the active diagonal or ends it, and a diagonal that ends long enough gives
a run at once.

So that common words don't start a diagonal with each of their earlier occurrences, a word
counts as the start of a phrase of 8, 16, 32, ... words, and most phrases occur once.  No run
is lost: inside a run whose smallest period is at most the phrase's length, the nearest
earlier occurrence of a phrase lies exactly one period back, since a nearer one would make
the period smaller.  The phrases of m words thus find the periods above m / 2 up to m, and
the work grows with the number of words times its logarithm, also in a text of one word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
# Every diagonal of a run has at least 16 matching words, so phrases of 8 lie within it.
SHORTEST_PHRASE = 8

RUNS = ("doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
        "runs_sha256 string, collapsed_sha256 string")


def longer_phrases(phrases: np.ndarray, words: int) -> np.ndarray:
    """Numbers of the phrases twice as long, from those of ``words`` words; -1 where a phrase occurs once.

    ``phrases[i]`` stands for the phrase that starts at word i; equal numbers mean equal phrases.
    """
    longer = np.full(max(0, len(phrases) - words), -1, np.int64)
    both = np.flatnonzero((phrases[:-words] >= 0) & (phrases[words:] >= 0))
    if len(both):
        pairs = phrases[both] * (len(phrases) + words) + phrases[both + words]
        _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
        longer[both] = np.where(count[number] > 1, number, -1)
    return longer


def earlier_occurrences(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of every phrase that occurred before, in order of places; the lag is to its nearest occurrence."""
    places = np.flatnonzero(phrases >= 0)
    places = places[np.argsort(phrases[places], kind="stable")]
    again = phrases[places[1:]] == phrases[places[:-1]]
    later, lags = places[1:][again], (places[1:] - places[:-1])[again]
    order = np.argsort(later)
    return later[order], lags[order]


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, given as numbers, ordered by start, then period.

    A run has at least 24 words and three periods, its period is its smallest, and no word beside it continues it.
    """
    found: list[tuple[int, int, int]] = []
    _, number, count = np.unique(words, return_inverse=True, return_counts=True)
    phrases, size = np.where(count[number] > 1, number, -1).astype(np.int64), 1
    while len(phrases) and phrases.max() >= 0 and MIN_PERIODS * (size // 2 + 1) <= len(words):
        if size >= SHORTEST_PHRASE:
            shortest = 1 if size == SHORTEST_PHRASE else size // 2 + 1
            places, lags = earlier_occurrences(phrases)
            fits = (lags >= shortest) & (lags <= size)
            first = last = lag = -1
            # The last pair is no occurrence; it ends the diagonal before it.
            for place, step in zip([*places[fits].tolist(), -1], [*lags[fits].tolist(), 0]):
                if step == lag and place == last + 1:
                    last = place
                    continue
                length = last - first + size + lag
                if lag > 0 and length >= max(MIN_WORDS, MIN_PERIODS * lag):
                    found.append((first - lag, length, lag))
                first, last, lag = place, place, step
        phrases, size = longer_phrases(phrases, size), 2 * size
    return sorted(found, key=lambda run: (run[0], run[2]))


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with the most periods; of equal ones, the first."""
    best = runs[0]
    for run in runs[1:]:
        if run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return words if keep.all() else [words[i] for i in np.flatnonzero(keep)]


def _measure(text: bytes | None) -> tuple:
    words = (text or b"").split()
    runs = []
    if len(words) >= MIN_WORDS:
        numbers: dict[bytes, int] = {}
        runs = periodic_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    best = (None,) * 4
    if runs:
        start, length, period = _strongest(runs)
        best = (start, length, period, 1000 * length // period)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    kept = b" ".join(collapsed(words, runs))
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(), kept


def find_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Periodic runs of ``docs(doc_id, text)``; other columns are not read.

    Returns one row per input row: n_runs; start, length, period (in words) and exponent_milli
    (thousandths of length / period) of the run with the most periods, null without a run;
    runs_sha256 of all runs, one ``start,length,period`` a line; collapsed_sha256 of the text without
    the repeated periods, its words joined by single spaces; and that text as ``collapsed_text`` if
    ``with_text``.  White space is ASCII.  A null text counts as empty and has no run; repeated rows
    are measured each; a text of any length is measured whole, in memory in proportion to it.
    """
    schema = RUNS + (", collapsed_text binary" if with_text else "")
    types = [pa.int64()] * 6 + [pa.string()] * 2 + [pa.binary()] * with_text
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *_measure(text))[:len(types)] for doc, text in zip(batch["doc_id"].to_pylist(), (t.as_py() for t in batch["text"]))]
            columns = zip(*rows) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
    return found.withColumn("collapsed_text", F.col("collapsed_text").cast("string")) if with_text else found
