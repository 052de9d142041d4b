"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A document's 64-bit fingerprint is the majority vote of its shingles' hash bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked documents form components.

Whole fingerprints of unrelated texts all lie about 32 bits apart, so a tree over
whole distances prunes little. The trees therefore index segments of the
fingerprint: if two fingerprints differ in at most k bits, then in at least one
of m segments they differ in at most k // m bits. Each segment has its own tree
of vantage points; a fingerprint descends to one leaf as an entry and, as a
query, to every leaf the triangle inequality leaves open at that radius. With the
default five segments for four bits the radius is zero and no copies are needed;
fewer segments give a positive radius and copies on the overlapping borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import ASCII_LOWER, stored, whole_text, with_workers, without_ids
from evcharge.llm.components import connected_components

HASH_SEED = 42
BLOCK = 256
LEAF_SIZE = 4096
MOST_AT_ONCE = 4 * LEAF_SIZE


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words (the whole text when it has fewer), repeats included."""
    parts = text.encode("utf-8").translate(ASCII_LOWER).split()
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    spans = zip(starts[: len(parts) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)


def fingerprint(text: str, words: int = 4) -> int:
    """Bit i is set when more than half of the shingle hashes have it set; zero for a text without words."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[start:start + (1 << 16)])
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fp): one row per document, the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": np.array([fingerprint(t, words) for t in batch["text"]], np.int64)})

    rows = with_workers(docs).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInPandas(run, "doc_id long, fp long")


def segment_masks(segments: int) -> list[int]:
    """Bit masks that cut 64 bits into ``segments`` neighbouring parts."""
    cuts = [round(i * 64 / segments) for i in range(segments + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]


def tree_leaves(fps: np.ndarray, max_bits: int, segments: int, levels: int) -> pd.DataFrame:
    """Leaves of every fingerprint: its own (entry) and those open to it as a query.

    Level l of a segment's tree has one vantage point; the left branch holds the
    fingerprints within half the segment's width of it. A query at distance d
    with radius r enters the left branch if d <= half + r and the right if d > half - r.
    """
    found = []
    radius = max_bits // segments
    for s, mask in enumerate(segment_masks(segments)):
        points = np.random.default_rng(s).integers(0, (1 << 64) - 1, levels, dtype=np.uint64, endpoint=True)
        half = mask.bit_count() // 2
        who, path, own = np.arange(len(fps)), np.zeros(len(fps), np.int64), np.ones(len(fps), bool)
        for point in points:
            far = np.bitwise_count((fps[who] ^ point) & np.uint64(mask)).astype(np.int64)
            left, right = far <= half + radius, far > half - radius
            home = far <= half
            own = np.concatenate((own[left] & home[left], own[right] & ~home[right]))
            path = np.concatenate((path[left] * 2, path[right] * 2 + 1))
            who = np.concatenate((who[left], who[right]))
        found.append(pd.DataFrame({"segment": s, "leaf": path, "fp": fps[who].view(np.int64), "own": own}))
    return pd.concat(found, ignore_index=True)


def leaf_links(fps: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the fingerprints of one leaf into groups; returns (fingerprint, smallest-placed member of its group).

    Every entry is compared with every query of the leaf whose distance to the
    leaf's vantage point differs by at most ``max_bits`` (no other can be near).
    Groups come back as stars, so a dense group of n gives n links, not n squared.
    """
    ring = np.bitwise_count(fps ^ fps[0]).astype(np.int64)
    order = np.lexsort((fps, ring))
    fps, own, ring = fps[order], own[order], ring[order]
    label = np.arange(len(fps))
    entries = np.flatnonzero(own)
    while True:
        new = label.copy()
        for start in range(0, len(entries), BLOCK):
            rows = entries[start:start + BLOCK]
            lo = np.searchsorted(ring, ring[rows[0]] - max_bits)
            hi = np.searchsorted(ring, ring[rows[-1]] + max_bits, side="right")
            entry, query = np.nonzero(np.bitwise_count(fps[rows, None] ^ fps[None, lo:hi]) <= max_bits)
            entry, query = rows[entry], query + lo
            np.minimum.at(new, entry, label[query])
            np.minimum.at(new, query, label[entry])
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(fps))
            return fps[linked], fps[label[linked]]
        label = new


def dealt_leaves(placed: DataFrame, most: int) -> DataFrame:
    """Add (first, second), so that no group of one leaf and these two holds much over ``most`` fingerprints.

    Thousands of near copies of one text share their leaves, and no further
    vantage point parts them. Such a leaf is cut into chunks, and every two
    chunks meet in a group of their own.
    """
    large = placed.groupBy("segment", "leaf").agg(F.count("*").alias("n")).where(F.col("n") > most)
    cut = placed.join(large, ["segment", "leaf"], "left").withColumn("chunks", F.coalesce(F.ceil(2 * F.col("n") / most), F.lit(1)))
    cut = cut.withColumn("mine", F.pmod(F.xxhash64("fp"), "chunks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    met = cut.where((F.col("other") != F.col("mine")) | (F.col("chunks") == 1))
    return met.select(*placed.columns, F.least("mine", "other").alias("first"), F.greatest("mine", "other").alias("second"))


def similar_fingerprints(distinct: DataFrame, max_bits: int = 4, segments: int | None = None, most: int = MOST_AT_ONCE) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints (column fp) reachable over steps of ``max_bits`` bits.

    The trees get a level more each time the fingerprints double, so leaves stay
    about LEAF_SIZE large; a task compares about ``most`` fingerprints at a time.
    """
    parts = segments or max_bits + 1
    levels = max(1, (distinct.count() // LEAF_SIZE).bit_length())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield tree_leaves(batch["fp"].to_numpy(np.int64).view(np.uint64), max_bits, parts, levels)

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        a, b = leaf_links(leaf["fp"].to_numpy(np.int64).view(np.uint64), leaf["own"].to_numpy(bool), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = stored(with_workers(distinct).select("fp").mapInPandas(place, "segment int, leaf long, fp long, own boolean"), "leaves")
    return dealt_leaves(placed, most).groupBy("segment", "leaf", "first", "second").applyInPandas(search, "a long, b long").distinct()


def near_duplicate_components(docs: DataFrame, words: int = 4, max_bits: int = 4, segments: int | None = None) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links, the document's own
    included. Null text counts as empty; texts without words share fingerprint
    zero and are linked like any others. Rows with a null doc_id take part and
    keep it null; a component without any id has a null component_id. Repeated
    rows come back as often as they are given; an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = stored(similar_fingerprints(distinct, max_bits, segments), "fingerprint-links")
    roots = connected_components(links)
    named = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = named.join(firsts, "root").select("fp", "component_id")
    return marked.join(joined, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id, with all columns of ``docs``.

    Rows without a doc_id stay, and so do repeated rows of a kept document.
    """
    found = near_duplicate_components(docs, words, max_bits)
    return without_ids(docs, found.where(F.col("doc_id") != F.col("component_id")), "near-duplicates")
