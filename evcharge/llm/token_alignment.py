"""Alignment of the tokens of two tokenizers by pointer jumping.

Both tokenizers cut the same bytes. Every token points to the token of the other
tokenizer that covers its last byte, which reaches as far right as any overlapping
one. Doubling these pointers leads all tokens of a group, which overlap one another
in a chain, to the token at which the group ends.

Documents are encoded in blocks. A block keeps its distinct id pairs once, so
counting the pairs over the whole corpus moves few rows even for pairs that nearly
every document holds.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import stored, whole_text, with_workers

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 1 << 21
DOC = "doc_id long, n_a int, n_b int, n_groups int, n_links long, groups_sha256 string, n_pairs int"


def byte_of_letter() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: visible ones stand for themselves, the rest follow from 256 up."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level BPE vocabulary (JSON) and of a SentencePiece model."""

    byte_level: bytes
    pieces: bytes


def load_tokenizers(byte_level_file: str | None = None, piece_file: str | None = None) -> TokenizerFiles:
    """Read both files; by default byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    found = []
    for path, name in ((byte_level_file, "byte_bpe_50k.json"), (piece_file, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return TokenizerFiles(*found)


@lru_cache(maxsize=1)
def _byte_level_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    content = json.loads(vocabulary)
    special = {t["content"] for t in content.get("added_tokens", [])}
    letters = byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece writes: its text with spaces for the space mark, or the one byte it stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each A token and of each B token.

    Both arrays hold the byte offsets at which tokens end, rising to the same last offset.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    own = np.arange(n, n + len(b_ends))
    closes = a_ends[over_b] == b_ends
    far = np.concatenate((n + over_a, np.where(closes, own, over_b)))
    while True:
        further = far[far]
        if np.array_equal(further, far):
            break
        far = further
    group = (np.cumsum(closes) - 1)[far - n]
    return group[:n], group[n:]


def _counted(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, occurrences) of the distinct ids of each group, by group."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    return keys // size, keys % size, times


class Aligner:
    """Encodes texts with both tokenizers and links the tokens of each group."""

    def __init__(self, files: TokenizerFiles):
        self.a = _byte_level_encoder(files.byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.b_bytes = _piece_bytes(self.b)
        self.a_length = np.array([len(t) for t in self.a.decode_tokens_bytes(range(self.a.n_vocab))])
        self.b_length = np.array([len(t) for t in self.b_bytes])
        self.n_a, self.n_b = len(self.a_length), len(self.b_length)
        self.words = [f"{i}{mark}" for size, marks in ((self.n_a, ",|"), (self.n_b, ",;")) for mark in marks for i in range(size)]

    def encode(self, text: str, b_ids: list[int]) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, or none if one of them does not keep the bytes of the text."""
        raw = f" {text}".encode()
        if not text or b"".join(map(self.b_bytes.__getitem__, b_ids)) != raw:
            return [], []
        a_ids = self.a.encode_ordinary(f" {text}")
        return (a_ids, b_ids) if self.a.decode_bytes(a_ids) == raw else ([], [])

    def block(self, doc_ids: list[int], texts: list[str]) -> dict[str, list]:
        """One block: a row per document, the block's distinct pairs, and each document's pairs as places in them."""
        encoded = [self.encode(t, b) for t, b in zip(texts, self.b.encode(texts, num_threads=1))]
        a_count, b_count = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
        a, b = (np.array([i for e in encoded for i in e[side]], np.int64) for side in (0, 1))
        # Documents lie end to end: both tokenizers end at each document's end, so no group crosses it.
        a_group, b_group = group_ends(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        groups = int(b_group[-1]) + 1 if len(b) else 0
        a_size, b_size = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        doc_of_group = np.zeros(groups, np.int64)
        doc_of_group[b_group] = np.repeat(np.arange(len(texts)), b_count)

        ga, ia, ta = _counted(a_group, a, self.n_a)
        gb, ib, tb = _counted(b_group, b, self.n_b)
        first, width = np.searchsorted(gb, np.arange(groups)), np.bincount(gb, minlength=groups)
        reach = width[ga]
        left = np.repeat(np.arange(len(ga)), reach)
        right = np.arange(len(left)) - np.repeat(np.cumsum(reach) - reach, reach) + first[ga[left]]
        pair = ia[left] * self.n_b + ib[right]
        distinct, slot = np.unique(pair, return_inverse=True)
        held, at = np.unique(doc_of_group[ga[left]] * max(len(distinct), 1) + slot, return_inverse=True)
        links = np.bincount(at, weights=ta[left] * tb[right], minlength=len(held)).astype(np.int64)
        slots = held % max(len(distinct), 1)
        n_pairs = np.bincount(held // max(len(distinct), 1), minlength=len(texts))

        a_last, b_last = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (a_group, b_group))
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group]] = a + self.n_a * a_last
        codes[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = 2 * self.n_a + b + self.n_b * b_last
        ends = np.cumsum(a_count + b_count)
        digests = []
        for start, end in zip(ends - a_count - b_count, ends):
            written = "".join(map(self.words.__getitem__, codes[start:end].tolist()))[:-1]
            digests.append(hashlib.sha256(written.encode()).hexdigest() if written else "")

        n_groups = np.bincount(doc_of_group, minlength=len(texts))
        n_links = np.bincount(doc_of_group, weights=a_size * b_size, minlength=len(texts)).astype(np.int64)
        docs = zip(doc_ids, a_count.tolist(), b_count.tolist(), n_groups.tolist(), n_links.tolist(), digests, n_pairs.tolist())
        names = [c.split()[0] for c in DOC.split(", ")]
        return {"docs": [[dict(zip(names, d)) for d in docs]], "pairs": [distinct], "held_by": [np.bincount(slots, minlength=len(distinct))],
                "slots": [slots], "links": [links]}


def aligned_blocks(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """Blocks of documents (block, doc, slots, links, slot, pair, held_by): a row per document and one per distinct id pair of a block.

    Rows of documents have ``doc`` and list in ``slots`` and ``links`` which
    pairs of the block it holds and how often. Rows of pairs have the pair's
    ``slot``, the ``pair`` itself (A id times B's vocabulary size plus B id) and
    by how many documents of the block it is ``held_by``. No row is as large as
    a block, so readers that take many rows at once need little memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(shared.value)
        block = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def finished() -> Iterator[pd.DataFrame]:
            found = aligner.block(ids, texts)
            (docs,), (pairs,), (held_by,), (slots,), (links,) = (found[c] for c in ("docs", "pairs", "held_by", "slots", "links"))
            cuts = np.cumsum([d["n_pairs"] for d in docs])[:-1]
            yield pd.DataFrame({"block": block, "doc": docs, "slots": pd.Series(np.split(slots, cuts), dtype=object), "links": pd.Series(np.split(links, cuts), dtype=object),
                                "slot": None, "pair": None, "held_by": None})
            if len(pairs):
                yield pd.DataFrame({"block": block, "doc": None, "slots": None, "links": None, "slot": np.arange(len(pairs)), "pair": pairs, "held_by": held_by})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                if ids and size + len(text) > BLOCK_CHARS:
                    yield from finished()
                    ids, texts, size, block = [], [], 0, block + 1
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text)
                size += len(text)
        if ids:
            yield from finished()

    rows = with_workers(docs).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInPandas(run, f"block long, doc struct<{DOC.replace(' ', ':').replace(',:', ',')}>, slots array<int>, links array<long>, slot int, pair long, held_by int")


def align_tokens(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) for every row of ``docs`` (doc_id, text).

    A group is a stretch of bytes between offsets where tokens of both tokenizers
    end; every A token of a group is linked to every B token of it. An id pair
    counts the documents (rows) that hold it linked. ``n_best`` are the links whose
    count no other pair of the same A id exceeds, ``count_sum`` adds up the counts
    of all links. Groups are written as ``a1,a2|b1;a3|b2,b3`` for the digest.

    Null and empty texts, and texts that a tokenizer does not keep byte for byte,
    have zeros and an empty digest. Repeated rows and null ids each get their row.
    """
    blocks = stored(aligned_blocks(docs, files), "token-blocks")
    size = sentencepiece.SentencePieceProcessor(model_proto=files.pieces).get_piece_size()
    pairs = blocks.where("pair is not null").select("block", "slot", "pair", "held_by")
    counts = stored(pairs.groupBy("pair").agg(F.sum("held_by").alias("count")).withColumn("a", F.floor(F.col("pair") / size)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = pairs.join(known, "pair").select(F.col("block").alias("of"), "slot", "count", "best")

    def run(found: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        of_pair = np.zeros((2, len(known)), np.int64)
        of_pair[:, known["slot"].to_numpy(np.int64)] = known["best"], known["count"]
        slots, links = (np.concatenate(found[c].tolist()).astype(np.int64) for c in ("slots", "links"))
        totals = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(of_pair[:, slots] * links, axis=1)), axis=1)
        ends = np.cumsum(found["n_pairs"].to_numpy())
        found["n_best"], found["count_sum"] = totals[:, ends] - totals[:, ends - found["n_pairs"].to_numpy()]
        return found.drop(columns=["block", "n_pairs", "slots", "links"])

    # Blocks reach a worker one at a time.
    documents = blocks.where("doc is not null").select("block", "doc.*", "slots", "links")
    return documents.groupBy("block").cogroup(looked_up.groupBy("of")).applyInPandas(run, DOC.replace(", n_pairs int", ", n_best long, count_sum long"))
