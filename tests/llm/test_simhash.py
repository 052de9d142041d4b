"""SimHash components equal a brute-force search, also on odd rows and with copies on tree borders."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from evcharge.llm import simhash
from evcharge.llm.components import connected_components


def brute_fingerprint(text: str | None, words: int = 4) -> int:
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    parts = [w for w in parts.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    runs = [parts[i:i + words] for i in range(len(parts) - words + 1)] or ([parts] if parts else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, prints, max_bits):
    root = dict(enumerate(range(len(ids))))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    groups = {}
    for i, doc in enumerate(ids):
        if doc is not None:
            groups[find(i)] = min(doc, groups.get(find(i), doc))
    return [groups.get(find(i)) for i in range(len(ids))]


def test_spark_and_library_hash_agree(spark):
    text = "alpha beta Ünï gamma"
    signed = spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]
    assert signed % (1 << 64) == xxhash.xxh64_intdigest(text, 42)


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE two"), (None, "one two"), (9, "a\x85b c d e")]
    for doc in range(10, 60):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([60, 300]))]
        rows.append((doc, " ".join(base)))
        for copy in range(rng.choice([0, 0, 2])):
            edited = list(base)
            edited[rng.randrange(len(edited))] = "Changed"
            rows.append((doc * 100 + copy, "  ".join(edited)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, fp int, component_id string")
    got = sorted(map(tuple, simhash.near_duplicate_components(docs).collect()), key=str)
    prints = [brute_fingerprint(t) for _, t in rows]
    want = brute_components([d for d, _ in rows], prints, 4)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    assert got == sorted(((d, p, c) for (d, _), p, c in zip(rows, signed, want)), key=str)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *[c for c in want if c is not None]}


@pytest.mark.parametrize("segments", [1, 2, 3, 5])
def test_tree_search_finds_every_link(segments):
    rng = np.random.default_rng(segments)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
    fps = np.unique(np.concatenate((base, near)))
    leaves = simhash.tree_leaves(fps, 4, segments, levels=6)
    assert (leaves[leaves["own"]].groupby("segment")["fp"].nunique() == len(fps)).all()
    linked = set()
    for _, leaf in leaves.groupby(["segment", "leaf"]):
        a, b = simhash.leaf_links(leaf["fp"].to_numpy().view(np.uint64), leaf["own"].to_numpy(), 4)
        linked |= {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    assert {frozenset((a, b)) for a, b in zip(base.tolist(), near.tolist()) if a != b} <= linked


def test_large_leaves_are_dealt_over_tasks_without_losing_links(spark):
    rng = np.random.default_rng(9)
    centre = rng.integers(0, 1 << 62)
    flips = {tuple(sorted(rng.choice(62, rng.integers(0, 7), replace=False).tolist())) for _ in range(250)}
    fps = sorted({int(centre) ^ sum(1 << b for b in f) for f in flips} | {int(x) for x in rng.integers(0, 1 << 62, 50)})
    table = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = simhash.similar_fingerprints(table, 4, most=40).collect()
    found = brute_components(fps, fps, 4)
    root = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [root.get(f, f) for f in fps] == found
    leaves = spark.createDataFrame(simhash.tree_leaves(np.array(fps, np.uint64), 4, 5, levels=1))
    groups = simhash.dealt_leaves(leaves, 40).groupBy("segment", "leaf", "first", "second").count()
    assert groups.agg(F.max("count")).first()[0] <= 80


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_components(docs).count() == 0
    assert simhash.without_near_duplicates(docs).count() == 0
