"""Removal of long repeats on texts the tests build, checked against a scan of every window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from evcharge.llm import run_index


def plain(rows, size):
    """The digest rows by a dictionary of all windows."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        if doc_id is not None:
            for i in range(len(data) - size + 1):
                w = data[i:i + size]
                first[w] = min(first.get(w, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - size + 1 if doc_id is not None else 0):
            if first[data[i:i + size]] < doc_id:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(map(str, found))


def made_up_rows():
    """Texts that share passages of many lengths, with near copies, repeats within a text and other odd rows."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé漢", k=rng.randint(2, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    common = [prose(n) for n in (8, 9, 10, 11, 12, 40, 300)]
    rows = [(i, prose(rng.randint(0, 20)) + rng.choice(common) + prose(rng.randint(0, 20)) + rng.choice(common)) for i in range(0, 160, 2)]
    base = prose(200)
    rows += [(200 + i, base[:i * 13] + "#" + base[i * 13 + 1:]) for i in range(40)]
    rows += [(300, "a" * 4000), (301, "b" + "a" * 300), (302, "ab" * 400), (303, "ba" * 200), (304, "a" * 49), (309, "a" * 49), (305, "a" * 50), (310, "a" * 50), (311, base), (311, "#" + base), (306, "\0" * 120), (307, "x" + "\0" * 60),
             (5, None), (7, ""), (None, base), (None, None), (4, base), (4, base + prose(30)), (210, base), (210, base)]
    return rows


@pytest.mark.parametrize("most", [8192, 5])
def test_removed_bytes_equal_a_scan_of_all_windows(spark, monkeypatch, most):
    monkeypatch.setattr(run_index, "MOST_PASSAGES", most)
    monkeypatch.setattr(run_index, "INDEX_BYTES", 20_000)
    monkeypatch.setattr(run_index, "SLICE_BYTES", 3_000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, anchor int, data string")
    found = run_index.repeat_digest(run_index.without_long_repeats(docs)).collect()
    assert sorted(str(tuple(r)) for r in found) == plain(rows, 50)
    assert run_index.without_long_repeats(docs.limit(0)).count() == 0


def test_matches_name_the_first_holder():
    passages = [b"the quick brown fox jumps", b"a quick brown fox jumped", b"the quick brown fox jumps over", b"slow"]
    index = run_index.RunIndex(passages, np.array([7, 3, 5, 1]), 10)
    for passage, row in zip(passages, index.matches()):
        for i, first in enumerate(row[:len(passage)]):
            window = passage[i:i + 10]
            holders = [d for p, d in zip(passages, (7, 3, 5, 1)) if len(window) == 10 and window in p]
            assert first == min(holders, default=run_index.NO_DOC)
    copies = run_index.RunIndex([b"the quick brown fox %d" % i for i in range(1000, 1900)], np.arange(900), 10)
    assert len(copies.start) < 900 * 23 / 4  # copies share their runs


@pytest.mark.parametrize("copies", [1, 40])
def test_suffixes_are_in_order(copies):
    rng = np.random.default_rng(5)
    for kinds in (2, 30, 256):
        passages = [rng.integers(0, kinds, rng.integers(1, 70), dtype=np.uint8).tobytes() for _ in range(30)] * copies
        suffixes = [tuple(b + 1 for b in p[i:]) for p in passages for i in range(len(p) + 1)]
        letters = np.array([s[0] if s else 0 for s in suffixes])
        order, same = run_index.RunIndex._sorted_suffixes(letters, np.array([len(s) for s in suffixes]), 71, 50)
        assert order.tolist() == sorted(range(len(suffixes)), key=lambda i: suffixes[i])
        starts = [suffixes[i][:50] for i in order]
        assert same.tolist() == [False] + [a == b for a, b in zip(starts, starts[1:])]


def test_texts_move_by_document_alone(spark):
    """Else a join by document and text would send all texts over the network once more."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, "the same long line of text in every document, " * 2 + str(i % 3)) for i in range(9)], "doc_id long, text string")
        found = run_index.without_long_repeats(docs)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(doc_id" in plan and not re.search(r"hashpartitioning\(doc_id#\d+L?, text_hash", plan)
        assert found.count() == 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
