"""Conversations rebuilt from messages that quote each other.

Quoted passages are read at every nesting level, hashed after normalisation and
joined to the message that first wrote them. The links give a tree of replies;
each path from a first message to an unanswered one is a conversation, in reply
order and without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import stored, whole_text, with_workers

QUOTE = re.compile(r"(?:\s?>)+ ?")
# Lines that announce a quote in mails, in four languages.
ANNOUNCED = re.compile(r"^(On|Am|Le|El) .*(wrote|schrieb|a écrit|escribió)\s*:$")


def passages(text: str) -> list[tuple[int, str]]:
    """(nesting level, passage) in order: neighbouring lines of one level, cut at blank lines, without quote marks."""
    lines = []
    for line in text.split("\n"):
        mark = QUOTE.match(line)
        lines.append((mark.group().count(">") if mark else 0, line[mark.end():] if mark else line))
    found = []
    for (level, blank), group in groupby(lines, key=lambda x: (x[0], not x[1].strip())):
        if not blank:
            found.append((level, "\n".join(line for _, line in group)))
    return found


def own_text(parts: list[tuple[int, str]]) -> str:
    """What the message itself says: its unquoted passages without lines that only announce a quote."""
    kept = []
    for (level, text), following in zip(parts, [*parts[1:], (0, "")]):
        if level == 0:
            lines = text.split("\n")
            if following[0] and ANNOUNCED.match(lines[-1].strip()):
                lines.pop()
            if lines:
                kept.append("\n".join(lines))
    return "\n\n".join(kept)


def passage_hash(text: str) -> int:
    """Hash of a passage, small letters and single spaces only."""
    return xxhash.xxh64_intdigest(" ".join(text.lower().split())) - (1 << 63)


def read_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(message_id, text) with own texts, and (message_id, level, h, size) for every passage."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [passages(t) for t in batch["text"]]
            own = [own_text(p) for p in parts]
            # What counts as written here are the own passages as they are quoted later.
            yield pd.DataFrame({"message_id": batch["message_id"], "text": own, "parts": [
                [{"level": 0, "h": passage_hash(t), "size": len(t)} for t in o.split("\n\n") if t]
                + [{"level": level, "h": passage_hash(t), "size": len(t)} for level, t in p if level] for p, o in zip(parts, own)]})

    rows = with_workers(messages).where("message_id is not null").select(F.col("message_id").cast("long").alias("message_id"), whole_text().alias("text"))
    read = stored(rows.mapInPandas(run, "message_id long, text string, parts array<struct<level:int,h:long,size:int>>"), "messages")
    return read.select("message_id", "text").dropDuplicates(["message_id"]), read.select("message_id", F.inline("parts")).distinct()


def reply_links(parts: DataFrame) -> DataFrame:
    """(message_id, parent_id): each quoting message and the earlier message it answers.

    A passage belongs to the smallest message id that wrote it in answer to the
    same passage, or else to the smallest that wrote it at all; so a phrase that
    many threads repeat does not tie them together. The parent is the writer of
    the longest passage at the least nested level that has a known writer.
    """
    answered = parts.where("level > 0").groupBy("message_id", (F.col("level") - 1).alias("level")).agg(
        F.max(F.struct("size", "h"))["h"].alias("answered"))
    placed = parts.join(answered, ["message_id", "level"], "left").withColumn("answered", F.coalesce("answered", F.lit(0)))
    written = placed.where("level = 0").groupBy("h", "answered").agg(F.min("message_id").alias("same"))
    anywhere = written.groupBy("h").agg(F.min("same").alias("other"))
    quoted = placed.where("level > 0").join(anywhere, "h").join(written, ["h", "answered"], "left")
    quoted = quoted.withColumn("parent_id", F.when(F.col("same") < F.col("message_id"), F.col("same")).otherwise(F.col("other"))).where("parent_id < message_id")
    best = F.min(F.struct("level", (-F.col("size")).alias("s"), "parent_id"))
    return quoted.groupBy("message_id").agg(best["parent_id"].alias("parent_id"))


def messages_above(last: DataFrame, links: DataFrame) -> DataFrame:
    """(last_id, message_id, back): every message of ``last`` (message_id) and all it answers, ``back`` replies earlier.

    ``links`` holds (message_id, parent_id). Links over 1, 2, 4, ... replies are
    built first; each message then finds the ones above it in as many joins, so
    only the rows of the result are ever made for a long thread.
    """
    jumps = []
    jump = links.select("message_id", "parent_id")
    while not jump.isEmpty():
        jumps.append(jump)
        further = jump.select(F.col("message_id").alias("parent_id"), F.col("parent_id").alias("further"))
        jump = stored(jump.join(further, "parent_id").select("message_id", F.col("further").alias("parent_id")), "reply-jumps")
    steps = last.select(F.col("message_id").alias("last_id"), "message_id", F.lit(0).alias("back"))
    for i, jump in reversed(list(enumerate(jumps))):
        here, above = F.struct("message_id", "back"), F.struct(F.col("parent_id").alias("message_id"), (F.col("back") + (1 << i)).alias("back"))
        both = F.when(F.col("parent_id").isNull(), F.array(here)).otherwise(F.array(here, above))
        steps = steps.join(jump, "message_id", "left").select("last_id", F.inline(both))
    return steps


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """(last_id, first_id, turns): one conversation for every message nobody answers.

    ``messages`` holds (message_id, text); ids rise with time and rows that share
    an id are copies. turns is an array of (turn, message_id, text) from the
    first message on, quotes removed. A message that quotes nothing known starts
    a thread; equal messages count as the earliest one when they are quoted.
    Null texts are empty turns, and rows with a null message_id are left out.
    """
    texts, parts = read_messages(messages)
    links = stored(reply_links(parts), "reply-links")
    last = texts.select("message_id").join(links.select(F.col("parent_id").alias("message_id")).distinct(), "message_id", "left_anti")
    steps = messages_above(last, links)
    told = steps.join(texts, "message_id").groupBy("last_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("turn"), "message_id", "text"))).alias("turns"))
    turns = F.transform("turns", lambda t, i: F.struct(i.alias("turn"), t["message_id"].alias("message_id"), t["text"].alias("text")))
    return told.select("last_id", F.col("turns")[0]["message_id"].alias("first_id"), turns.alias("turns"))
