"""Removal of long byte strings that an earlier document holds, with run-length compressed Burrows-Wheeler indexes.

Every window of ``min_bytes`` bytes has an anchor: the least hash of the short
strings in it. Equal windows have equal anchors, so only passages around anchors
that several documents hold need comparing, and all passages of an anchor meet in
one index. An index sorts the suffixes of its passages, keeps the transform as
runs, and streams every passage through them backwards to learn where a match of
``min_bytes`` bytes starts and which document holds it first.

A text that an earlier document holds whole needs no index: all its windows have
an earlier holder. Only the first document with a text is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from evcharge.llm.common import sliced, stored, whole_text, with_workers

GRAM = 16
INDEX_BYTES = 1 << 20
MOST_PASSAGES = 8192
SLICE_BYTES = 1 << 20
# The place of a passage in one number: part of the document, start in its text, number of windows.
PART_BIT, START_BIT, WINDOWS = 37, 6, 63
NO_DOC = np.iinfo(np.int64).max
# Anchors travel as their low bits: one that stands for two strings only brings more passages into an index.
ANCHOR_BITS = (1 << 40) - 1


def _slid(values: np.ndarray, width: int, join) -> np.ndarray:
    """join(a, b, length of a) over every ``width`` neighbouring entries, by doubling."""
    parts, size, result, done = values, 1, None, 0
    while True:
        if width & size:
            n = len(values) - done - size + 1
            result = parts if result is None else join(result[:max(n, 0)], parts[done:], size)
            done += size
        if done == width:
            return result
        parts = join(parts[:max(len(parts) - size, 0)], parts[size:], size)
        size *= 2


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A well mixed hash of the ``width`` bytes from every position."""
    base = 0x9E3779B97F4A7C15
    h = _slid(data.astype(np.uint64) + np.uint64(1), width, lambda a, b, size: a * np.uint64(pow(base, size, 1 << 64)) + b)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def anchored_passages(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """(text number, start, windows, anchor): stretches of neighbouring windows that share their anchor.

    A passage has at most min_bytes - GRAM + 1 windows; longer stretches are cut
    from their start on, so copies of a stretch are cut alike.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    span = min_bytes - GRAM + 1
    if len(data) < min_bytes:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    least = _slid(gram_hashes(data, GRAM), span, lambda a, b, size: np.minimum(a, b[:len(a)]))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    usable = np.arange(len(least)) + min_bytes <= ends[text]
    new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    since = np.arange(len(least)) - np.repeat(first, np.diff(np.append(first, len(least))))
    starts = np.flatnonzero((since % span == 0) & usable)
    cuts = np.flatnonzero((since % span == 0) | ~usable)
    windows = np.append(cuts, len(least))[np.searchsorted(cuts, starts, side="right")] - starts
    return text[starts], starts - (ends - sizes)[text[starts]], windows, least[starts].astype(np.int64)


class RunIndex:
    """Run-length compressed Burrows-Wheeler transform of many passages, each known by the first document that holds it.

    Runs also end where the next ``min_bytes`` bytes change, so all suffixes of a
    run start with the same ones or are all shorter. Of each run the index keeps its letter, its
    first row, where the step back from that row leads, and as its sample the
    earliest document among its suffixes.
    """

    def __init__(self, passages: list[bytes], first_docs: np.ndarray, min_bytes: int):
        sizes = np.array([len(p) + 1 for p in passages], np.int64)
        letters = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(sizes) - 1
        letters[ends] = 0
        left = np.repeat(ends, sizes) - np.arange(len(letters))
        order, same = self._sorted_suffixes(letters, left, int(sizes.max()), min_bytes)
        short = left[order] < min_bytes
        same[1:] |= short[1:] & short[:-1]
        before = letters[order - 1]
        before[np.isin(order, ends - sizes + 1)] = 0
        starts = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | ~same[1:]))
        self.start, self.letter = starts, before[starts]
        length = np.diff(np.append(starts, len(order)))
        by_letter = np.argsort(self.letter.astype(np.int16), kind="stable")
        self.back = np.empty(len(starts), np.int64)
        self.back[by_letter] = np.cumsum(length[by_letter]) - length[by_letter]
        sample = np.minimum.reduceat(np.repeat(first_docs, sizes)[order], starts)
        match = np.flatnonzero(~same[starts])
        self.first_doc = np.repeat(np.minimum.reduceat(sample, match), np.diff(np.append(match, len(starts))))
        self.first_doc[short[starts]] = NO_DOC
        self.longest, self.n = int(sizes.max()), len(passages)

    @staticmethod
    def _sorted_suffixes(letters: np.ndarray, left: np.ndarray, longest: int, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """(suffixes in order, whether each starts with the same min_bytes bytes as the one before).

        A suffix ends with its passage; equal ones keep the order of the passages.
        """
        n, bits = len(letters), len(letters).bit_length()

        def shifted(values: np.ndarray, by: int) -> np.ndarray:
            return np.where(left >= by, np.append(values[by:], np.zeros(min(by, n), np.int64)), 0)

        def ranked(key: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
            """Order and rank of keys of up to ``most``; plain numbers sort several times as fast as positions by key."""
            if most.bit_length() + bits < 64:
                packed = np.sort((key << bits) + np.arange(n))
                order, ordered = packed & ((1 << bits) - 1), packed >> bits
            else:
                order = np.argsort(key, kind="stable")
                ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
            return order, rank

        # The letters that occur, numbered without gaps, so that more of them fit into the first key.
        used = np.bincount(letters, minlength=1) > 0
        used[0] = True
        letters, kinds = (np.cumsum(used) - 1)[letters], int(used.sum())
        key, depth = letters, 1
        while depth < min_bytes and (kinds ** (depth + 1)).bit_length() + bits < 64:
            key = key * kinds + shifted(letters, depth)
            depth += 1
        order, rank = ranked(key, kinds ** depth)
        start = None
        while True:
            if depth <= min_bytes <= 2 * depth:
                start = (rank << bits) + shifted(rank, min_bytes - depth)
            if depth >= longest and start is not None:
                return order, np.append(False, start[order][1:] == start[order][:-1])
            order, rank = ranked((rank << bits) + shifted(rank, depth), (n << bits) + n)
            depth *= 2

    def matches(self) -> np.ndarray:
        """Row p, column i: the first document that holds the min_bytes bytes from byte i of passage p; NO_DOC behind the last window.

        All passages step back together from their ends; a step costs one search among the runs.
        """
        found = np.full((self.longest, self.n), NO_DOC)
        passage = row = np.arange(self.n)
        size, bits = np.zeros(self.n, np.int64), self.n.bit_length()
        for step in range(self.longest):
            run = np.searchsorted(self.start, row, side="right") - 1
            found[step, passage] = self.first_doc[run]
            size[passage] = step
            more = self.letter[run] > 0
            # In the order of their rows, neighbouring passages search neighbouring runs.
            ordered = np.sort(((self.back[run] + row - self.start[run])[more] << bits) + passage[more])
            row, passage = ordered >> bits, ordered & ((1 << bits) - 1)
        steps = size - np.arange(self.longest)[:, None]
        return np.where(steps >= 0, np.take_along_axis(found, np.maximum(steps, 0), axis=0), NO_DOC).T


def _start(places: np.ndarray) -> np.ndarray:
    """The start offsets held in packed places."""
    return (places >> START_BIT) & ((1 << PART_BIT - START_BIT) - 1)


def repeated_texts(rows: DataFrame) -> DataFrame:
    """(doc_id, about) for the few documents whose texts need more than the doc_id to be told apart; ``about`` maps a text's hash to part and copy.

    ``copy`` says that a document with a smaller doc_id has the same text; every
    window then has an earlier holder. Different texts under one doc_id get
    their own ``part``. All other texts have no row here.
    """
    known = rows.select("doc_id", "text_hash", F.length("data").alias("n")).distinct()
    groups = known.groupBy("text_hash", "n").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    copies = known.join(groups, ["text_hash", "n"]).where("first_doc < doc_id").select("doc_id", "text_hash", F.lit(0).alias("part"), F.lit(True).alias("copy"))
    parts = known.groupBy("doc_id").agg(F.sort_array(F.collect_set("text_hash")).alias("texts")).where("size(texts) > 1").select(
        "doc_id", F.posexplode("texts").alias("part", "text_hash")).select("doc_id", "text_hash", "part", F.lit(False).alias("copy"))
    return copies.unionByName(parts).groupBy("doc_id", "text_hash").agg(F.max("part").alias("part"), F.max("copy").alias("copy")).groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("text_hash", F.struct("part", "copy")))).alias("about"))


def shared_anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(anchor, doc_id, place, crowded) for passages whose anchor stands in documents with different ids.

    ``place`` packs part, start and number of windows into one number, as this
    is the largest exchange. ``crowded`` anchors have over MOST_PASSAGES passages.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in sliced(batches, "data", SLICE_BYTES):
            rows = rows[~rows["copy"]]
            text, start, windows, anchor = anchored_passages(rows["data"].tolist(), min_bytes)
            place = (rows["part"].to_numpy(np.int64)[text] << PART_BIT) + (start << START_BIT) + windows
            yield pd.DataFrame({"anchor": anchor & ANCHOR_BITS, "doc_id": rows["doc_id"].to_numpy()[text], "place": place})

    holders = Window.partitionBy("anchor")
    every = with_workers(texts).mapInPandas(anchors, "anchor long, doc_id long, place long")
    return every.select("*", F.min("doc_id").over(holders).alias("least"), F.max("doc_id").over(holders).alias("most"), F.count("*").over(holders).alias("n")).where(
        "least < most").select("anchor", "doc_id", "place", (F.col("n") > MOST_PASSAGES).alias("crowded"))


def cut_passages(texts: DataFrame, anchors: DataFrame, indexes: int, min_bytes: int) -> DataFrame:
    """(index, doc_id, place, passage): the bytes around the given anchors; equal anchors have the same one of ``indexes`` numbers."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in sliced(batches, "data", SLICE_BYTES):
            text = np.repeat(np.arange(len(rows)), rows["places"].map(len))
            place, index = np.concatenate(rows["places"].tolist()), np.concatenate(rows["indexes"].tolist())
            own = (place >> PART_BIT == rows["part"].to_numpy()[text]) & ~rows["copy"].to_numpy()[text]
            text, place, index = text[own], place[own], index[own]
            start, data = _start(place), rows["data"].tolist()
            ends = start + (place & WINDOWS) + min_bytes - 1
            passages = [data[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), ends.tolist())]
            yield pd.DataFrame({"index": index, "doc_id": rows["doc_id"].to_numpy()[text], "place": place, "passage": passages})

    index = F.pmod(F.xxhash64("anchor"), F.lit(indexes)).cast("int").alias("index")
    at = anchors.select("doc_id", "place", index).groupBy("doc_id").agg(F.collect_set(F.struct("place", "index")).alias("at")).select(
        "doc_id", F.col("at.place").alias("places"), F.col("at.index").alias("indexes"))
    return texts.join(at, "doc_id").mapInPandas(cut, "index int, doc_id long, place long, passage binary")


def marked_by_index(passages: DataFrame, min_bytes: int) -> DataFrame:
    """(doc_id, place, bits): bit i is set if an earlier document holds window i of the passage.

    Passages with the same index number share a run-length index.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        kind, passage = pd.factorize(rows["passage"])
        doc_id = rows["doc_id"].to_numpy()
        first_doc = np.full(len(passage), NO_DOC)
        np.minimum.at(first_doc, kind, doc_id)
        firsts = RunIndex(list(passage), first_doc, min_bytes).matches()[:, :min_bytes - GRAM + 1]
        bits = ((firsts[kind] < doc_id[:, None]).astype(np.int64) << np.arange(firsts.shape[1])).sum(axis=1)
        return pd.DataFrame({"doc_id": doc_id, "place": rows["place"], "bits": bits})[bits != 0]

    return passages.groupBy("index").applyInPandas(run, "doc_id long, place long, bits long")


def marked_one_by_one(passages: DataFrame, min_bytes: int) -> DataFrame:
    """The same marks for passages of crowded anchors, whose index could outgrow a task.

    Equal passages are merged first; then their windows are grouped one by one.
    """
    kinds = passages.groupBy("passage").agg(F.min("doc_id").alias("first_doc"))
    windows = kinds.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("passage") - min_bytes))).withColumn("window", F.expr(f"substring(passage, at + 1, {min_bytes})"))
    least = windows.groupBy("window").agg(F.min("first_doc").alias("first"))
    firsts = windows.join(least, "window").groupBy("passage").agg(F.sort_array(F.collect_list(F.struct("at", "first")))["first"].alias("firsts"))
    bits = F.aggregate(F.reverse("firsts"), F.lit(0).cast("long"), lambda seen, first: seen * 2 + (first < F.col("doc_id")).cast("long"))
    return passages.join(firsts, "passage").select("doc_id", "place", bits.alias("bits")).where("bits != 0")


def without_long_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) for every row of ``docs`` (doc_id, text).

    A byte goes if it lies in a string of ``min_bytes`` bytes that also starts in
    a document with a smaller doc_id, as the texts were given. ``kept`` are the
    bytes that stay and ``removed`` the (start, until) offsets of the gaps; a
    cut can fall inside a character. A null text counts as empty. Rows with a
    null doc_id have no earlier document and are none themselves. Rows that share
    a doc_id do not count as earlier than each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("data"))
    hashed = rows.where("doc_id is not null").withColumn("text_hash", F.xxhash64("data"))
    # Joined by doc_id alone, as in every later step, so the texts need not move again.
    about = F.col("about")[F.col("text_hash")]
    texts = hashed.join(stored(repeated_texts(hashed), "repeated-texts"), "doc_id", "left").select(
        "doc_id", F.coalesce(about["part"], F.lit(0)).alias("part"), F.coalesce(about["copy"], F.lit(False)).alias("copy"), "data")
    anchors = stored(shared_anchors(texts, min_bytes), "shared-anchors")
    crowded = stored(anchors.where("crowded"), "crowded-anchors")
    total = anchors.agg(F.sum(F.col("place").bitwiseAND(WINDOWS) + min_bytes)).first()[0] or 0
    indexes = int(total // INDEX_BYTES) + 1
    # One plan from here on, so that Spark moves the texts once and reads that exchange for every join.
    indexed = marked_by_index(cut_passages(texts, anchors.where("not crowded"), indexes, min_bytes), min_bytes)
    apart = marked_one_by_one(cut_passages(texts, crowded, indexes, min_bytes), min_bytes)
    marks = indexed.unionByName(apart).groupBy("doc_id").agg(F.collect_set(F.struct("place", "bits")).alias("at")).select(
        "doc_id", F.col("at.place").alias("places"), F.col("at.bits").alias("bits"))

    def gaps(size: int, part: int, copy: bool, places: np.ndarray | None, bits: np.ndarray | None) -> np.ndarray:
        """Which bytes of a text go."""
        if copy or places is None:
            return np.full(size, copy and size >= min_bytes)
        own = places >> PART_BIT == part
        at, bit = np.nonzero(bits[own][:, None] >> np.arange(min_bytes - GRAM + 1) & 1)
        starts = _start(places[own])[at] + bit
        depth = np.bincount(starts, minlength=size + 1) - np.bincount(starts + min_bytes, minlength=size + 1)
        return np.cumsum(depth)[:-1] > 0

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in sliced(batches, "data", SLICE_BYTES):
            kept, removed = [], []
            for data, *about in rows[["data", "part", "copy", "places", "bits"]].itertuples(index=False):
                gone = gaps(len(data), *about)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append([{"start": a, "until": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": rows["data"].map(len), "kept": kept, "removed": removed})

    result = "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,until:long>>"
    unknown = rows.where("doc_id is null").select("doc_id", F.length("data").cast("long").alias("n_bytes"), F.col("data").alias("kept"), F.expr("cast(array() as array<struct<start:long,until:long>>)").alias("removed"))
    return texts.join(marks, "doc_id", "left").mapInPandas(cut, result).unionByName(unknown)


def repeat_digest(found: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of the result of without_long_repeats."""
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
