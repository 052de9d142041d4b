"""Language-model scores by deleted interpolation of bigram and unigram estimates.

The probability of a token is ``w * c(previous, token) / c(previous)`` plus
``(1 - w)`` times a smoothed unigram estimate. The weight w depends on how often
the previous token occurred (one weight per power of two) and is learned by
expectation-maximisation on documents whose counts are taken out of the estimates.

Counts never pass through one place. Documents are packed into blocks; each
block sends its distinct n-grams, as sorted 64-bit hashes, to the shard that
owns their hash range, and gets their totals over the corpus back in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import ASCII_LOWER, hash_remainder, small_batches, stored, whole_text, with_workers

END = xxhash.xxh64_intdigest(b"")  # the end of a text, also the context of its first word
BLOCK_TOKENS, BLOCKS_PER_SHARD = 500_000, 4  # a worker holds one block or one shard at a time, many times over while it sorts
TEXTS_AT_ONCE = 256
BINS_PER_DECADE, LOWEST = 50, -10
UNIGRAM, BIGRAM = 0, 1


def pack(values: np.ndarray) -> bytes:
    """The array's bytes by significance, so that a general compressor finds the bytes that hardly change."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array given to ``pack``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def text_tokens(text: str) -> np.ndarray:
    """Hashes of the words, ASCII capitals lowered, and of the end."""
    words = text.encode("utf-8").translate(ASCII_LOWER).split()
    return np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1)


def bigram_keys(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per token for it and the token before; ``tokens`` index ``words``."""
    now = words[tokens]
    before = np.concatenate(([END], now[:-1])).astype(np.uint64)
    before[np.cumsum(sizes)[:-1]] = END
    return before * np.uint64(0x9E3779B97F4A7C15) + now


def parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[dict]]:
    """Up to ``size`` rows at a time, so that a batch's texts or blocks are not all copied into Python at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size).to_pylist()


def text_blocks(docs: DataFrame, held_out_in: int) -> DataFrame:
    """Blocks of tokenised documents; role 0 is scored only, 1 tunes the weights, 2 and more only count."""
    schema = pa.schema([("block", pa.string()), ("role", pa.int32()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary())])

    def block(role: int, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        row = {"block": uuid.uuid4().hex, "role": role, "ids": ids, "sizes": pack(np.array([len(t) for t in texts], np.int32)),
               "words": pack(words), "tokens": pack(tokens.astype(np.int32))}
        return pa.RecordBatch.from_pylist([row], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, tuple[list, list, list[int]]] = {r: ([], [], [0]) for r in range(3)}
        for rows in parts(batches, TEXTS_AT_ONCE):
            for row in rows:
                rest = row["rest"]
                ids, texts, size = open_blocks[min(rest, 2)]
                ids.append(row["doc_id"])
                texts.append(text_tokens(row["text"]))
                size[0] += len(texts[-1])
                if size[0] >= BLOCK_TOKENS:
                    yield block(min(rest, 2), ids, texts)
                    open_blocks[min(rest, 2)] = ([], [], [0])
        for role, (ids, texts, _) in open_blocks.items():
            if ids:
                yield block(role, ids, texts)

    rows = with_workers(docs).select(F.col("doc_id").cast("long").alias("doc_id"), hash_remainder("doc_id", held_out_in).cast("int").alias("rest"), whole_text().alias("text"))
    return rows.mapInArrow(run, "block string, role int, ids array<long>, sizes binary, words binary, tokens binary")


def corpus_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """(block, role, kind, shard, totals, tuned, distinct, tokens): corpus counts of every block's n-grams.

    totals counts an n-gram in all training documents, tuned in those that tune
    the weights. distinct and tokens, on one row per shard, count its training n-grams.
    """

    schema = pa.schema([("block", pa.string()), ("role", pa.int32()), ("kind", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
        for (row,) in parts(batches, 1):
            words, tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.int32)
            pairs = np.unique(bigram_keys(words, tokens, unpack(row["sizes"], np.int32)), return_counts=True)
            for kind, (keys, counts) in enumerate(((words, np.bincount(tokens, minlength=len(words))), pairs)):
                cuts = [*np.searchsorted(keys, edges), len(keys)]
                counts = counts.astype(np.int32)
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "role": row["role"], "kind": kind, "shard": s, "keys": pack(keys[a:b]), "counts": pack(counts[a:b])}
                                                  for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], schema)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack(k, np.uint64) for k in rows["keys"]]
        counts = np.concatenate([unpack(c, np.int32) for c in rows["counts"]])
        role = np.repeat(rows["role"].to_numpy(), [len(k) for k in keys])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts * (role > 0), len(known)).astype(np.int64)
        tuned = np.bincount(place, counts * (role == 1), len(known)).astype(np.int64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        out = rows[["block", "role", "kind", "shard"]].copy()
        out["totals"] = [pack(totals[p]) for p in np.split(place, cuts)]
        out["tuned"] = [pack(tuned[p]) if r == 1 else b"" for p, r in zip(np.split(place, cuts), rows["role"])]
        first = np.arange(len(rows)) == 0
        out["distinct"], out["tokens"] = first * int((totals > 0).sum()), first * int(totals.sum())
        return out

    asked = blocks.mapInArrow(ask, "block string, role int, kind int, shard int, keys binary, counts binary")
    return asked.groupBy("kind", "shard").applyInPandas(
        answer, "block string, role int, kind int, shard int, totals binary, tuned binary, distinct long, tokens long")


def _token_counts(block: pd.Series, counts: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token of a block: count of the token, of the one before and of both together; and the texts' sizes."""
    words, tokens, sizes = unpack(block["words"], np.uint64), unpack(block["tokens"], np.int32), unpack(block["sizes"], np.int32)
    counts = counts.sort_values("shard")
    one, two = (np.concatenate([unpack(t, np.int64) for t in counts.loc[counts["kind"] == k, column]]) for k in (UNIGRAM, BIGRAM))
    _, pair = np.unique(bigram_keys(words, tokens, sizes), return_inverse=True)
    now = one[tokens]
    before = np.concatenate(([0], now[:-1]))
    before[np.concatenate(([0], np.cumsum(sizes)[:-1]))] = one[np.searchsorted(words, np.uint64(END))]
    return now, before, two[pair], sizes


def _bucket(context: np.ndarray) -> np.ndarray:
    """Power of two of a context's frequency; 0 also for one that never occurred."""
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def learn_weights(ratios: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Bigram weight per context bucket by expectation-maximisation.

    ``ratios`` counts tuning tokens by bucket and by the ratio of their bigram to
    their unigram estimate; the likelihood depends on nothing else.
    """
    weights = np.zeros(64)
    for bucket, rows in ratios.groupby("bucket"):
        ratio, n, w = rows["ratio"].to_numpy(), rows["n"].to_numpy(), 0.5
        for _ in range(rounds):
            w = float((n * w * ratio / (w * ratio + 1 - w)).sum() / n.sum())
            w = min(w, 1 - 1e-6)
        weights[bucket] = w
    return weights


def score_documents(docs: DataFrame, held_out_in: int = 10, shards: int | None = None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    Documents whose crc32(doc_id) leaves remainder 0 modulo ``held_out_in`` are
    scored but not learned from. Tokens are the words, ASCII capitals lowered,
    and the end of the text. base_score is the log10 probability under unigram
    counts with 0.1 added, score that of the interpolated model. Null texts
    count as empty (the end alone); repeated rows count and are scored as often
    as they are given; without training documents both scores use empty counts.
    """
    spark = docs.sparkSession
    with small_batches(spark):
        blocks = stored(text_blocks(docs, held_out_in), "token-blocks", large_rows=True)
    # More text means more shards, not larger ones.
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_SHARD)
    with small_batches(spark):
        counts = stored(corpus_counts(blocks, shards), "ngram-counts")
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("distinct").alias("v"), F.sum("tokens").alias("n")).collect()}
    v, n = (totals[UNIGRAM]["v"], totals[UNIGRAM]["n"]) if totals else (0, 0)
    tuned_tokens = 0.1 * (v + 1)

    def ratios(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        all_now, all_before, all_both, _ = _token_counts(block.iloc[0], found, "totals")
        own_now, own_before, own_both, _ = _token_counts(block.iloc[0], found, "tuned")
        now, before, both = all_now - own_now, all_before - own_before, all_both - own_both
        usable = before > 0
        # The size of the tuning part is the same factor for all tokens and small; the whole corpus stands for it.
        ratio = both[usable] / before[usable] * (n + tuned_tokens) / (now[usable] + 0.1)
        bins = np.where(ratio > 0, np.round(np.log10(np.maximum(ratio, 10.0 ** LOWEST)) * BINS_PER_DECADE), -99999).astype(np.int64)
        return pd.DataFrame({"bucket": _bucket(before[usable]), "bin": bins}).value_counts().reset_index(name="n")

    tuning = blocks.where("role = 1").groupBy("block").cogroup(counts.where("role = 1").groupBy("block")).applyInPandas(ratios, "bucket long, bin long, n long")
    seen = tuning.groupBy("bucket", "bin").agg(F.sum("n").alias("n")).toPandas()  # buckets times bins, whatever the corpus
    seen["ratio"] = np.where(seen["bin"] > -99999, 10.0 ** (seen["bin"].clip(lower=-9999) / BINS_PER_DECADE), 0.0)
    weights = learn_weights(seen)

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        now, before, both, sizes = _token_counts(row, found, "totals")
        one = (now + 0.1) / (n + 0.1 * (v + 1))
        w = np.where(before > 0, weights[_bucket(before)], 0.0)
        mixed = w * both / np.maximum(before, 1) + (1 - w) * one
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return pd.DataFrame({"doc_id": pd.array(list(row["ids"]), "Int64"), "held_out": row["role"] == 0, "n_tokens": sizes.astype(np.int64),
                             "n_known": np.add.reduceat((now > 0).astype(np.int64), starts), "train_tokens": n,
                             "base_score": np.add.reduceat(np.log10(one), starts), "score": np.add.reduceat(np.log10(mixed), starts)})

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
