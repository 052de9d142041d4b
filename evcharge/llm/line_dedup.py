"""Removal of passages that an earlier document already holds, by pairwise alignment of lines.

A line ends at a newline or at the end of a sentence, so a passage pasted into
the middle of a paragraph is still found. Documents that share rare lines are
paired with the earliest document holding them, the common lines of each pair
are aligned with patience diff, and aligned blocks are cut from the later
document. Passages whose lines also stand scattered over other documents are
found by hashes of whole runs of lines. The earliest copy of every line always stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from evcharge.llm.common import sliced, stored, whole_text, with_workers

PIECE = re.compile(r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
SHORT = 4
SLICE_CHARS = 1 << 20


def split_lines(text: str) -> list[str]:
    """Cut a text into lines that join back to it; a line of under four words joins the one before."""
    lines: list[str] = []
    for piece in PIECE.findall(text):
        if lines and piece.count(" ") + 1 < SHORT:
            lines[-1] += piece
        else:
            lines.append(piece)
    return lines


def line_keys(lines: list[str]) -> tuple[list[int], list[int]]:
    """A hash of each line, and how often the line occurred before in the text; both together are unique within it."""
    seen: Counter[str] = Counter()
    keys, earlier = [], []
    for line in lines:
        line = line.strip()
        keys.append(xxhash.xxh64_intdigest(line) - (1 << 63))
        earlier.append(seen[line])
        seen[line] += 1
    return keys, earlier


def shortest_runs(lines: list[str], min_words: int) -> list[list[tuple[int, int, int]]]:
    """For each line, the (hash, first line, last line) of runs of neighbouring lines that just reach ``min_words`` words.

    A line has the shortest run that starts with it and the shortest that ends
    with it, if there are any; a run that is both is left to its first line.
    Together they cover every line of every passage of ``min_words`` words, and
    equal passages have equal runs.
    """
    bare = [line.strip() for line in lines]
    ends = np.cumsum([0] + [len(line.split()) for line in bare])
    data = b"".join(xxhash.xxh64_digest(line) for line in bare)
    run_ends = np.searchsorted(ends, ends[:-1] + min_words).tolist()
    run_starts = (np.searchsorted(ends, ends[1:] - min_words, side="right") - 1).tolist()
    runs = []
    for i in range(len(lines)):
        spans = {(i, run_ends[i] - 1)}
        if run_starts[i] >= 0 and run_ends[run_starts[i]] - 1 != i:
            spans.add((run_starts[i], i))
        runs.append([(xxhash.xxh64_intdigest(data[8 * a:8 * b + 8]) - (1 << 63), a, b) for a, b in sorted(spans) if b < len(lines)])
    return runs


def text_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, line_no, line, nth, words, runs) for every line of every document with an id.

    ``line`` and ``nth`` are those of line_keys, ``runs`` those of shortest_runs.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches, "text", SLICE_CHARS):
            ids, counts, keys, nth, words, runs = [], [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                lines = split_lines(text)
                ids.append(doc_id)
                counts.append(len(lines))
                found, earlier = line_keys(lines)
                keys += found
                nth += earlier
                words += [line.count(" ") + 1 for line in lines]
                runs += shortest_runs(lines, min_words)
            yield pd.DataFrame({"doc_id": np.repeat(np.array(ids, np.int64), counts),
                                "line_no": np.concatenate([np.arange(n) for n in counts] or [[]]).astype(np.int32),
                                "line": np.array(keys, np.int64), "nth": np.array(nth, np.int32), "words": np.array(words, np.int32), "runs": pd.Series(runs, dtype=object)})

    rows = with_workers(docs).where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInPandas(run, "doc_id long, line_no int, line long, nth int, words int, runs array<struct<run:long,since:int,until:int>>")


def patience(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of (line, other line) that rises in both, by patience sorting; lines are unique."""
    tops: list[int] = []
    piles: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, other) in enumerate(pairs):
        at = bisect_left(tops, other)
        back[i] = piles[at - 1] if at else -1
        if at == len(tops):
            tops.append(other)
            piles.append(i)
        else:
            tops[at], piles[at] = other, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def common_blocks(pairs: list[tuple[int, int]], words: dict[int, int], min_words: int) -> set[int]:
    """Lines of the later document inside aligned blocks of at least ``min_words`` words.

    Blocks that stand in another order in the two documents are left over by the
    alignment and taken from the rest. As lines are unique, an alignment holds
    such a block whole or not at all, so aligning the rest again and again would
    find the same blocks.
    """
    pairs = sorted(pairs)
    chain = patience(pairs)
    used = set(chain)
    cut: set[int] = set()
    for part in (chain, [p for p in pairs if p not in used]):
        block: list[tuple[int, int]] = []
        for pair in [*part, (-9, -9)]:
            if block and pair != (block[-1][0] + 1, block[-1][1] + 1):
                if sum(words[line] for line, _ in block) >= min_words:
                    cut.update(line for line, _ in block)
                block = []
            block.append(pair)
    return cut


def held_runs(lines: DataFrame) -> DataFrame:
    """(doc_id, cut): the line numbers of each run of lines that an earlier document holds too."""
    runs = lines.select("doc_id", F.inline("runs"))
    holders = runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    return runs.join(holders, "run").where("first_id < doc_id").select("doc_id", F.sequence("since", "until").alias("cut"))


def repeated_lines(docs: DataFrame, min_words: int = 20, reach: int = 3) -> DataFrame:
    """(doc_id, cut): line numbers to remove from every document that repeats passages of an earlier one.

    Each repeated line proposes two partners: the earliest document holding it
    and the earliest document holding the rarest line within ``reach`` lines.
    So a document has at most two alignment rows per line, however many
    documents share its lines. Runs of lines that any earlier document holds are
    cut as well, whoever the partners are.
    """
    every = stored(text_lines(docs, min_words), "lines")
    # Only lines that several documents hold can match, in themselves or as the end of a run.
    known = every.where("nth = 0").groupBy("line").agg(F.count("*").alias("holders")).where("holders > 1").select("line")
    lines = stored(every.join(known, "line", "left_semi"), "shared-lines")
    shared = lines.groupBy("line", "nth").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")).where("copies > 1")
    repeated = lines.drop("runs").join(shared, ["line", "nth"])
    around = Window.partitionBy("doc_id").orderBy("line_no").rangeBetween(-reach, reach)
    rarest = F.min(F.struct("copies", "first_id")).over(around)
    proposed = repeated.withColumn("rarest", rarest).withColumn("partner", F.explode(F.array_distinct(F.array("first_id", "rarest.first_id"))))
    other = lines.select(F.col("doc_id").alias("partner"), "line", "nth", F.col("line_no").alias("other_no"))
    matched = proposed.where("partner < doc_id").join(other, ["partner", "line", "nth"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("partner", "line_no", "other_no", "words")).alias("m"))

    @F.pandas_udf("array<int>")
    def cut_lines(partner: pd.Series, line: pd.Series, other_no: pd.Series, words: pd.Series) -> pd.Series:
        found = []
        for p, a, b, w in zip(partner, line, other_no, words):
            size = dict(zip(a.tolist(), w.tolist()))
            by_partner: dict[int, list[tuple[int, int]]] = {}
            for who, x, y in zip(p.tolist(), a.tolist(), b.tolist()):
                by_partner.setdefault(who, []).append((x, y))
            found.append(sorted(set().union(*(common_blocks(pairs, size, min_words) for pairs in by_partner.values()))))
        return pd.Series(found)

    columns = [F.col("m")[c] for c in ("partner", "line_no", "other_no", "words")]
    aligned = with_workers(matched).select("doc_id", cut_lines(*columns).alias("cut")).where("size(cut) > 0")
    return aligned.unionByName(held_runs(lines)).groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("cut")))).alias("cut"))


def without_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Every row and column of ``docs`` (doc_id, text), with repeated passages cut from later documents.

    "Later" means a larger doc_id. A document whose whole text repeats earlier
    ones keeps its row with an empty text. Rows with a null doc_id or null text
    are returned as they are, and rows that share a doc_id must share their text;
    shared lines outside blocks of ``min_words`` words
    stay. An n_chars column, if there is one, is counted anew for changed texts.
    """

    @F.pandas_udf("string")
    def without(text: pd.Series, cut: pd.Series) -> pd.Series:
        out = []
        for t, lines in zip(text, cut):
            if t is None:
                out.append(None)
                continue
            gone = set(lines.tolist())
            out.append("".join(line for i, line in enumerate(split_lines(t)) if i not in gone))
        return pd.Series(out, dtype=object)

    cuts = stored(repeated_lines(docs, min_words), "cut-lines").select(F.col("doc_id").alias("__doc"), F.col("cut").alias("__cut"))
    # Texts that stay as they are need not meet their cuts: Spark sorts them out by id alone, and moves only the others
    # as long as the ids are few enough to send to every executor.
    ids, same = stored(cuts.select("__doc"), "cut-documents"), F.col("doc_id") == F.col("__doc")
    changed = docs.join(ids, same, "left_semi").join(cuts, same).withColumn("__text", without(F.col("text"), F.col("__cut")))
    new = {"text": F.col("__text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("__text").cast(docs.schema["n_chars"].dataType), F.col("n_chars"))
    return docs.join(ids, same, "left_anti").unionByName(changed.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns]))
