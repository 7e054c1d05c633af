"""Exact Jaccard self-join of documents over word shingles, as a join of regions in a metric space.

Distances obey the triangle inequality, so two close documents have nearly equal distances to
any third set, a pivot.  The join uses this three times:

* Distance to the empty set is the size of a set.  It puts documents into rings, and those within
  reach of the next ring are replicated to it.
* In a ring, shingles are dealt by hash to more slices than two linked sets can differ in, so at
  least one slice is equal.  The contents of the fullest slices are the pivots, and documents at
  distance zero from one share its region.  Overlapping regions form a family; only families are joined.
* A family is joined recursively: some members are pivots, the others go to the nearest and to all
  that are so near that a partner may lie there.  Large families are joined block by block.

Pivots taken from the documents alone cannot replace the second step: unrelated texts share
almost no shingles, so all distances are near 1 and every document would lie at every border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.scratch import stored

BLOCK = 256  # members of a family compared with as many others in one task
LEAF = 48
SIGNED = "doc_id bigint, n_shingles bigint, node bigint, regions array<bigint>"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle, an empty one has none."""
    words = (text or "").encode().lower().split()  # bytes: ASCII case and white space only
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)
    n = max(len(words) - width + 1, 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        total = _mix(total + hashed[k:k + n] + np.uint64(k + 1))
    return np.unique(total)


def _rings() -> np.ndarray:
    """Smallest set size of each ring; a ring ends where sizes are half as large again."""
    at = [1]
    while at[-1] < 2**40:
        at.append(max(at[-1] + 1, at[-1] * 3 // 2))
    return np.array(at)


RINGS = _rings()


def regions(s: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the regions that a set lies in: those of two sets with the given similarity have one in common.

    A set that can differ from its partners in d slices takes part with its d + 1 fullest slices.  All sets
    order slices alike, so the first slice that two linked sets share is among those of both.  Slices
    with few shingles, which unrelated texts share through a common line, are mostly left out.
    """
    keys = []
    size, largest = len(s), len(s) * 100 // percent
    home = int(np.searchsorted(RINGS, size, side="right")) - 1
    reach = int(np.searchsorted(RINGS, largest, side="right")) - 1
    mixed = _mix(s)
    for ring in range(home, reach + 1):
        end = int(RINGS[ring + 1]) - 1
        n = (100 - percent) * 2 * end // (100 + percent) * 13 // 10 + 1
        differ = (100 - percent) * (size + min(largest, end)) // (100 + percent)  # shingles that linked sets differ in at most
        slices = (((s >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], slices[1:] != slices[:-1]]))
        content = np.zeros(n, np.uint64)  # equal slices may also be empty in both sets
        content[slices[starts]] = np.add.reduceat(mixed, starts)
        key = _mix(content + _mix(np.arange(n, dtype=np.uint64) + np.uint64(ring << 32)))
        keys.append(key[np.lexsort((key, -np.bincount(slices, minlength=n)))[:differ + 1]])
    return np.concatenate(keys)


def _signed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, keys = [], [], []
            for text in batch["text"].to_pylist():
                s = shingles(text, width)
                n.append(len(s))
                node.append(int(_mix(np.add.reduce(_mix(s ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True))[0]) if len(s) else None)
                keys.append(regions(s, percent).view(np.int64) if len(s) else np.zeros(0, np.int64))
            offsets = np.cumsum([0, *map(len, keys)]).astype("int32")
            nodes = pa.array([x if x is None else x - 2**63 for x in node], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(n, pa.int64()), nodes,
                pa.ListArray.from_arrays(offsets, np.concatenate(keys) if keys else np.zeros(0, np.int64))],
                ["doc_id", "n_shingles", "node", "regions"])

    return docs.mapInArrow(run, SIGNED)


def _common(sets: list[np.ndarray], pivots: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every pivot with every set, as products of incidence matrices."""
    flat = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    terms = np.unique(np.concatenate(pivots))
    at = np.minimum(np.searchsorted(terms, flat), len(terms) - 1)
    held = terms[at] == flat
    row, at = row[held], at[held]
    if len(pivots) == len(sets):  # what only one set has is in no intersection but its own
        often = np.bincount(at, minlength=len(terms)) > 1
        at, row = (np.cumsum(often) - 1)[at[often[at]]], row[often[at]]
    total = np.zeros((len(pivots), len(sets)), np.float32)
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    place = {id(s): k for k, s in enumerate(sets)}
    rows = [place[id(p)] for p in pivots]
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        low, high = np.searchsorted(at, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[low:high], at[low:high] - start] = 1
        total += has[rows] @ has.T
    return total.astype(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the linked pairs among ``sets``, by recursive division around pivots."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    found = np.zeros((n, n), bool)
    reach = 2 * (1 - percent / 100) + 1e-9

    def compare(pivots: np.ndarray, rows: np.ndarray) -> np.ndarray:
        common = _common([sets[r] for r in rows], [sets[p] for p in pivots])
        union = sizes[pivots][:, None] + sizes[rows][None, :] - common
        found[np.ix_(pivots, rows)] |= 100 * common >= percent * union
        return 1 - common / union

    def join(rows: np.ndarray) -> None:
        if len(rows) > LEAF:
            distance = compare(rows[:: len(rows) // 8][:8], rows)
            near = distance <= distance.min(axis=0) + reach
            if (near.sum(axis=1) ** 2).sum() <= 0.5 * len(rows) ** 2:  # else division saves nothing
                for cell in near:
                    join(rows[cell])
                return
        if len(rows):
            compare(rows, rows)

    join(np.arange(n))
    np.fill_diagonal(found, True)
    return found | found.T


def _joined(blocks: DataFrame, percent: int) -> DataFrame:
    """Per block and member: the smallest member that it is connected with there, and its links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for same, members in zip(batch["same"].to_pylist(), batch["members"].to_pylist()):
                members.sort(key=lambda m: m["node"])
                sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
                part, copies = np.array([m["part"] for m in members]), np.array([m["copies"] for m in members])
                links = linked(sets, percent)
                np.fill_diagonal(links, False)
                label = np.arange(len(members))
                while True:
                    least = np.minimum(label, np.where(links, label, len(members)).min(axis=1))
                    if (least == label).all():
                        break
                    label = least[least]
                counted = links if same else links & (part[:, None] != part)
                nodes = [m["node"] for m in members]
                out += zip(nodes, [nodes[k] for k in label], (counted @ copies).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), (), ()))], ["a", "b", "links"])

    return blocks.mapInArrow(run, "a bigint, b bigint, links bigint")


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t, width).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[c] for c in ("node", "family", "copies")] + [sets], ["node", "family", "copies", "shingles"])

    return texts.mapInArrow(run, "node bigint, family bigint, copies bigint, shingles binary")


def _in_one_region(signed: DataFrame) -> DataFrame:
    """Links (a, b) between each text and the least one of every region that it shares.

    Regions are by far the largest table of the join, so they are shuffled only once.
    """
    members = signed.where("node IS NOT NULL").select(F.col("node").alias("a"), F.explode("regions").alias("region"))
    least = F.first("a").over(Window.partitionBy("region").orderBy("a"))
    return members.select("a", least.alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Link ``docs(doc_id, text)`` whose shingle sets have at least ``percent`` % similarity.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id that is
    reachable by links) and n_links (rows that it is linked with).  Null, empty and blank texts
    have no shingles, no links and their own id as component.  Rows that repeat an id and a text
    are linked copies.  A row without an id takes part as a text and gets the component of its
    copies.  Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    signed = stored(_signed(texts, width, percent), "signed")
    nodes = stored(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "nodes")

    families = stored(components(_in_one_region(signed)).toDF("node", "family").join(nodes, "node"), "families")

    parts = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    wanted = families.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "node", "family", "copies")
    sets = stored(_with_shingles(texts.join(wanted.hint("merge"), "doc_id").dropDuplicates(["node"]), width), "families-with-shingles")
    placed = sets.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    blocks = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("family", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
              .agg(F.collect_list(F.struct("node", "part", "copies", "shingles")).alias("members"))
              .select((F.col("p") == F.col("q")).alias("same"), "members"))
    links = stored(_joined(blocks, percent), "links")

    of_node = nodes.join(components(links.select("a", "b")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = of_node.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    verdict = of_node.join(least, "component").join(counts, "node", "left").select("node", "component_id", "copies", "links")
    return signed.drop("regions").join(verdict, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"))
