"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

Every word enters as four numbers: how much more often the word stood in toxic
than in clean training texts, whether it was seen, and the largest and the mean
such ratio of its character n-grams (which reach unseen forms of a stem). The
network reads windows of ``STEPS`` words that overlap by half; a document's score
is that of its most toxic window, so one insult in a long text counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import hash_remainder, whole_text, with_workers, without_ids
from evcharge.llm.gru import Weights, new_weights, project, train, window_logits

STEPS, STRIDE, HIDDEN = 32, 16, 8
MARKS = ".,;:!?\"'()[]*#$%&|-"
# Longer words are read in pieces that share OVERLAP characters, so every n-gram is whole in one of them.
GRAM_BITS, LONGEST, OVERLAP = 18, 40, 4
CACHED_WORDS = 1 << 18
WINDOWS_AT_ONCE = 1024
TEXTS_AT_ONCE = 256


def text_words(text: str) -> list[str]:
    """The text's lower-case words; those over LONGEST characters, as in scripts without spaces, in overlapping pieces."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    found = []
    for word in words:
        if len(word) > LONGEST:
            word = word.strip(MARKS)
        found += [word[i:i + LONGEST] for i in range(0, max(1, len(word) - OVERLAP), LONGEST - OVERLAP)]
    return found


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all byte n-grams (3 to 5, word edges marked) and the word each belongs to."""
    data = np.frombuffer("\0".join(f"^{w}$" for w in words).encode("utf-8"), np.uint8)
    word = np.cumsum(data == 0)
    buckets, owners = [], []
    code = data.astype(np.uint64)
    for n in range(2, 6):
        code = code[:-1] * np.uint64(0x100000001B3) + data[n - 1:]
        inside = word[:len(code)] == word[n - 1:]
        if n > 2:
            buckets.append((code[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BITS)).astype(np.int64))
            owners.append(word[:len(code)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, toxic_docs: int, clean_docs: int, prior: float = 8.0) -> np.ndarray:
    """Log ratio of document frequencies, drawn to zero where there are few documents."""
    share = toxic_docs / (toxic_docs + clean_docs)
    return np.log((toxic + prior * share) / (clean + prior * (1 - share)) * (1 - share) / share).astype(np.float32)


@dataclass
class ToxicityModel:
    """Word and n-gram ratios and the network's weights; None as weights means a constant score."""

    words: dict[str, float] = field(default_factory=dict)
    grams: np.ndarray = field(default_factory=lambda: np.zeros(1 << GRAM_BITS, np.float32))
    weights: Weights | None = None
    constant: float = 0.0


class WordInputs(dict):
    """Row numbers of words in a growing table of their inputs; row 0 is padding."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.new: list[str] = []
        self.rows = np.zeros((1, 4), np.float32)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = row = len(self.rows) + len(self.new) - 1
        return row

    def table(self) -> np.ndarray:
        """Inputs of all words asked for so far."""
        if self.new:
            words = [w.strip(MARKS) for w in self.new]
            known = [self.model.words.get(w) for w in words]
            buckets, owner = _grams(words)
            scores = self.model.grams[buckets]
            most, total = np.zeros(len(words), np.float32), np.bincount(owner, scores, len(words))
            np.maximum.at(most, owner, scores)
            mean = total / np.maximum(1, np.bincount(owner, minlength=len(words)))
            rows = np.stack(([k or 0.0 for k in known], [k is not None for k in known], most, mean), axis=1)
            self.rows = np.concatenate((self.rows, rows.astype(np.float32)))
            self.new = []
        return self.rows


def text_windows(texts: list[str], inputs: WordInputs) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of all overlapping windows, shape (windows, STEPS), and the text each belongs to."""
    rows: list[np.ndarray] = []
    counts = []
    for text in texts:
        words = np.fromiter(map(inputs.__getitem__, text_words(text)), np.int64)
        windows = max(1, -(-(len(words) - STRIDE) // STRIDE))
        rows.append(np.pad(words, (0, (windows + 1) * STRIDE - len(words))).reshape(-1, STRIDE))
        counts.append(windows)
    halves = np.concatenate(rows)
    last = np.cumsum(np.array(counts) + 1) - 1
    starts = np.delete(np.arange(len(halves)), last)
    return np.concatenate((halves[starts], halves[starts + 1]), axis=1), np.repeat(np.arange(len(texts)), counts)


def window_scores(weights: Weights, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The network's logit of every window of word rows."""
    out = np.empty(len(windows), np.float32)
    for start in range(0, len(windows), WINDOWS_AT_ONCE):
        steps = windows[start:start + WINDOWS_AT_ONCE].T
        out[start:start + steps.shape[1]] = window_logits(weights, project(weights, table[steps]), (steps > 0).astype(np.float32))
    return out


def fit_toxicity(texts: list[str], labels: list[int], rounds: int = 3, epochs: int = 6) -> ToxicityModel:
    """Fit on labelled texts. A label holds for a whole text, so each round trains on every text's most toxic window so far."""
    y = np.array(labels, np.float32)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(constant=float(y.mean()) if len(y) else 0.0)
    words = {0: Counter(), 1: Counter()}
    grams = np.zeros((2, 1 << GRAM_BITS), np.int64)
    for text, label in zip(texts, labels):
        found = sorted({w.strip(MARKS) for w in text_words(text)} - {""})
        if found:
            words[label].update(found)
            grams[label, np.unique(_grams(found)[0])] += 1
    sizes = (int(y.sum()), int(len(y) - y.sum()))
    known = sorted(words[0].keys() | words[1].keys())
    word_counts = np.array([[words[k][w] for w in known] for k in (0, 1)], np.int64)

    def counted(own: int | None = None) -> ToxicityModel:
        """Ratios over all texts or, to read a training text of label ``own``, over all but that text."""
        less = np.array([[own == 0], [own == 1]], np.int64)
        w, g = word_counts - less, np.maximum(grams - less, 0)
        seen = np.flatnonzero((w.min(axis=0) >= 0) & (w.sum(axis=0) > 0))
        ratios = _log_odds(w[1, seen], w[0, seen], *sizes)
        return ToxicityModel(dict(zip([known[i] for i in seen], ratios.tolist())), _log_odds(g[1], g[0], *sizes))

    model = counted()
    windows, owner, table = np.empty((0, STEPS), np.int64), np.empty(0, np.int64), np.zeros((1, 4), np.float32)
    for label in (0, 1):
        inputs, members = WordInputs(counted(own=label)), np.flatnonzero(y == label)
        rows, text = text_windows([texts[i] for i in members], inputs)
        windows = np.concatenate((windows, np.where(rows > 0, rows + len(table) - 1, 0)))
        owner, table = np.concatenate((owner, members[text])), np.concatenate((table, inputs.table()[1:]))
    weights = new_weights(4, HIDDEN)
    score = table[windows][:, :, [0, 2]].max(axis=1).sum(axis=1)
    balance = np.where(y == 1, len(y) / (2 * sizes[0]), len(y) / (2 * sizes[1])).astype(np.float32)
    for _ in range(rounds):
        order = np.lexsort((score, owner))
        best = windows[order[np.flatnonzero(np.diff(owner[order], append=len(texts)))]].T
        weights = train(weights, table[best], (best > 0).astype(np.float32), y, balance, epochs)
        score = window_scores(weights, table, windows)
    model.weights = weights
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, held_out_in: int, per_class: int, max_chars: int) -> tuple[list[str], list[int]]:
    """A bounded sample of training texts: up to ``per_class`` of either label, none over ``max_chars`` characters.

    Rows whose crc32(doc_id) leaves remainder 0 modulo ``held_out_in`` are never read for training.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).where(hash_remainder("doc_id", held_out_in) != 0)
    found = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars)).select("doc_id", F.length("text").alias("n"))
    usable = marked.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct().join(found, "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    picked = usable.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        usable.where("toxic = 0").orderBy(order, "doc_id").limit(per_class))
    # At most 2 * per_class rows of two numbers.
    rows = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(picked), "doc_id").orderBy("doc_id", "toxic", "text").collect()
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out_in: int = 5, per_class: int = 1500, max_chars: int = 10_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    The network is fitted on a sample of ``labels`` (doc_id, toxic) bounded by
    ``per_class`` and ``max_chars``; texts of every length are scored whole.
    score lies between 0 and 1, predicted is 1 from 0.5 up. Null and empty texts
    are scored as a window without words. Without labels of both kinds every
    score is the share of toxic labels (0 if there are none).
    """
    model = fit_toxicity(*labelled_texts(docs, labels, held_out_in, per_class, max_chars))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inputs = WordInputs(shared.value)
        for whole in batches:
            for start in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.iloc[start:start + TEXTS_AT_ONCE]
                score = np.full(len(batch), shared.value.constant)
                if shared.value.weights is not None:
                    if len(inputs) > CACHED_WORDS:
                        inputs = WordInputs(shared.value)
                    windows, owner = text_windows(batch["text"].tolist(), inputs)
                    best = np.full(len(batch), -np.inf)
                    np.maximum.at(best, owner, window_scores(shared.value.weights, inputs.table(), windows))
                    score = 1 / (1 + np.exp(-best))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    rows = with_workers(docs).select(F.col("doc_id").cast("long").alias("doc_id"), (hash_remainder("doc_id", held_out_in) == 0).alias("held_out"), whole_text().alias("text"))
    return rows.mapInPandas(run, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns; rows with a null doc_id stay."""
    return without_ids(docs, score_toxicity(docs, labels).where("predicted = 1"), "toxic")
