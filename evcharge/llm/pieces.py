"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a Viterbi search.

The automaton reports, at every character, all pieces that end there; a single
pass relaxes the best score of each position from them. Texts decode back
exactly: characters that no piece covers are written as byte pieces, and so is
the space mark where it stands in the text itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import whole_text, with_workers

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Bounds of the cache: its entries, and the characters of a chunk worth remembering.
CACHED_CHUNKS, CACHED_LENGTH = 1 << 18, 40


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and scores by id; ``bytes_at`` is the id of the piece for byte 0."""

    pieces: list[str]
    scores: list[float]
    bytes_at: int


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    return Vocabulary([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], model.piece_to_id("<0x00>"))


class PieceCoder(dict):
    """Encodes and decodes texts; remembers the ids of short chunks (a word with all space marks before it).

    Pieces may hold a run of spaces, but no usable piece has a space behind another
    character or a newline, so the best segmentation of a text is that of its chunks.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.first = vocabulary.bytes_at
        self.automaton = ahocorasick.Automaton()
        self.raw = [p.replace(SPACE, " ").encode("utf-8") for p in vocabulary.pieces]
        for i in range(256):
            self.raw[self.first + i] = bytes([i])
        for i, (piece, score) in enumerate(zip(vocabulary.pieces, vocabulary.scores)):
            if i >= self.first + 256 and SPACE not in piece.lstrip(SPACE) and "\n" not in piece:
                self.automaton.add_word(piece, (i, len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores[i] for i, _, _ in self.automaton.values()) - 10

    def _bytes(self, text: str) -> list[int]:
        return [self.first + b for b in text.encode("utf-8")]

    def __missing__(self, chunk: str) -> list[int]:
        head, *lines = chunk.split("\n")
        ids = self._segment(head)
        for line in lines:
            ids += self._bytes("\n") + (self[line] if line else [])
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = ids
        return ids

    def _segment(self, chunk: str) -> list[int]:
        """Viterbi over one chunk: best[i] is the best score of its first i characters."""
        best, back = [0.0], [(-1, 0)]

        def unknown_to(end: int) -> None:
            while len(best) <= end:
                best.append(best[-1] + self.unknown)
                back.append((-1, len(best) - 2))

        for last, (piece, length, score) in self.automaton.iter(chunk):
            unknown_to(last + 1)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                back[last + 1] = (piece, start)
        unknown_to(len(chunk))
        found: list[list[int]] = []
        at = len(chunk)
        while at:
            piece, start = back[at]
            found.append([piece] if piece >= 0 else self._bytes(chunk[start:at].replace(SPACE, " ")))
            at = start
        return [i for ids in reversed(found) for i in ids]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; a space is put before it, which decode takes off."""
        ids: list[int] = []
        for i, part in enumerate(text.split(SPACE)):
            if i:
                ids += self._bytes(SPACE)
            for chunk in CHUNK.findall((SPACE if i == 0 else "") + part.replace(" ", SPACE)):
                ids += self[chunk]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.raw.__getitem__, ids))[1:].decode("utf-8", errors="replace")


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, n_tokens, exact) for every row of ``docs`` (doc_id, text).

    exact says whether the ids decode to the very text. Null texts count as
    empty, and an empty text is the space mark alone. Repeated rows and rows
    with a null doc_id come back as they are given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("exact", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                values, counts, exact = [np.empty(0, np.int32)], [], []
                for text in part.column(1).to_pylist():
                    ids = coder.encode(text)
                    values.append(np.array(ids, np.int32))
                    counts.append(len(ids))
                    exact.append(coder.decode(ids) == text)
                    if len(coder) > CACHED_CHUNKS:
                        coder.clear()
                ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(counts, pa.int64()), pa.array(exact, pa.bool_())], schema=schema)

    rows = with_workers(docs).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, exact boolean")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(shared.value)
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return with_workers(encoded).select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")
