"""Token alignment on texts the tests build, checked against a plain version of the same rules."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from evcharge.llm import token_alignment

TEXTS = ["Hello world, unaligned tokenisation!", "naïve café – 漢字かな 😀😀 end", "  two  spaces\n\n\tand tabs ", "<|endoftext|> and <s> are plain here",
         "a" * 5000, "ab" * 700 + " " * 900, "Hello world, unaligned tokenisation!", "space mark ▁ inside", "", None, "x", "12345678901234567890 != 3.14159"]


@pytest.fixture(scope="module")
def files():
    return token_alignment.load_tokenizers()


def plain_groups(a_ends, b_ends):
    """Group numbers from the offsets that both sides share."""
    common = sorted(set(a_ends) & set(b_ends))
    return [[sum(c < e for c in common) for e in ends] for ends in (a_ends, b_ends)]


def test_pointer_jumping_finds_common_ends():
    rng = np.random.default_rng(3)
    for _ in range(200):
        last = int(rng.integers(1, 60))
        a, b = (np.append(np.sort(rng.choice(last, rng.integers(0, last), replace=False))[1:], last) for _ in range(2))
        a, b = (np.unique(np.maximum(x, 1)) for x in (a, b))
        assert [g.tolist() for g in token_alignment.group_ends(a, b)] == plain_groups(a.tolist(), b.tolist())


def plain_alignment(texts, files):
    """Every document's figures by loops over tokens, with the tokenizers library for the byte-level side."""
    a_side = Tokenizer.from_str(files.byte_level.decode())
    a_side.encode_special_tokens = True
    letters = token_alignment.byte_of_letter()
    aligner = token_alignment.Aligner(files)
    docs = []
    for text in texts:
        raw = f" {text or ''}".encode()
        a = a_side.encode(f" {text or ''}", add_special_tokens=False).ids
        b = aligner.b.encode(text or "")
        a_bytes, b_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a], [aligner.b_bytes[i] for i in b]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            docs.append(([], [], []))
            continue
        ga, gb = plain_groups(*(np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)))
        groups = [([i for i, g in zip(a, ga) if g == n], [i for i, g in zip(b, gb) if g == n]) for n in range(max(gb) + 1)]
        docs.append((a, b, groups))
    holders = defaultdict(int)
    links = [Counter((i, j) for x, y in groups for i in x for j in y) for _, _, groups in docs]
    for found in links:
        for pair in found:
            holders[pair] += 1
    highest = defaultdict(int)
    for (i, _), count in holders.items():
        highest[i] = max(highest[i], count)
    rows = []
    for (a, b, groups), found in zip(docs, links):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), sum(found.values()), hashlib.sha256(written.encode()).hexdigest() if a else "",
                     sum(n for (i, j), n in found.items() if holders[i, j] == highest[i]), sum(n * holders[p] for p, n in found.items())))
    return rows


@pytest.mark.parametrize("block_chars", [1, 4000, 1 << 21])
def test_alignment_equals_plain_version(spark, files, monkeypatch, block_chars):
    rows = [(i, t, 5, "x") for i, t in enumerate(TEXTS)] + [(None, "Hello there", 5, "x"), (0, TEXTS[0], 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int, pairs string").coalesce(1)
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block_chars)
    found = token_alignment.align_tokens(docs, files).collect()
    expected = [(r[0], *e) for r, e in zip(rows, plain_alignment([r[1] for r in rows], files))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_no_row_holds_a_whole_block(spark, files):
    texts = ["one two three", "two three four", "", "unaligned tokenisation"]
    rows = token_alignment.aligned_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), files).collect()
    docs, pairs = [r for r in rows if r["doc"]], [r for r in rows if not r["doc"]]
    assert [r["doc"]["doc_id"] for r in docs] == [0, 1, 2, 3] and len({r["block"] for r in rows}) == 1
    assert [len(r["slots"]) for r in docs] == [r["doc"]["n_pairs"] for r in docs]
    assert sorted(r["slot"] for r in pairs) == sorted({s for r in docs for s in r["slots"]})
    assert sum(r["held_by"] for r in pairs) == sum(len(r["slots"]) for r in docs)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, files).count() == 0


def test_long_texts_without_spaces(files):
    aligner = token_alignment.Aligner(files)
    for text in ("a" * 200_000, " " * 200_000, "漢字" * 30_000):
        doc = aligner.block([1], [text])["docs"][0][0]
        assert doc["n_links"] >= max(doc["n_a"], doc["n_b"]) > 0
