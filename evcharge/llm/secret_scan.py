"""Secret scanning with a trigram inverted index.

Each rule's regular expression is turned into a Boolean trigram query that every
match must satisfy. A block of documents is indexed by the trigrams those
queries name, the postings are intersected, and only the remaining candidates
are checked with the expression itself. A rule without mandatory trigrams reads
every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op, _parser as parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from evcharge.llm.common import ASCII_LOWER, whole_text, with_workers

# A query is a list of clauses, all required; a clause is a set of alternatives,
# one required; an alternative is a set of trigrams, all required.
Query = list[frozenset[frozenset[bytes]]]
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the group whose length counts, and the least length."""

    kind: str
    pattern: str
    group: int
    least: int
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Formats that are secrets whatever stands around them: the header of a private key,
# a signed web token, and an address that holds a user's password.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 0, 1),
    Rule("address", r"(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s:/@]*:([^\s/@]+)@", 1, 1),
)


def _strings(node) -> set[str] | None:
    """The finite set of strings a part of an expression matches, or None if it is large or open."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 4:
        return {chr(c) for _, c in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] == 1 and value[0] == 0:
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams of lower-cased text that every match of ``pattern`` contains; empty if none are mandatory."""
    query: Query = []

    def close(found: set[str]) -> None:
        options = [frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in (s.encode().translate(ASCII_LOWER) for s in found)]
        if options and all(options):  # an option that asks for more than another adds nothing
            query.append(frozenset(o for o in options if not any(p < o for p in options)))

    run = {""}
    for node in parser.parse(pattern):
        part = _strings(node)
        if part is None or len(run) * len(part) > MOST_STRINGS:
            close(run)
            run = {""} if part is None else part
        else:
            run = {a + b for a in run for b in part}
    close(run)
    return query


def _code(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def postings(texts: list[str], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Trigram code to the ascending positions in ``texts`` of the documents that contain it.

    ``wanted`` flags the codes to index, out of all 2**24.
    """
    pages = [t.encode("utf-8").translate(ASCII_LOWER) for t in texts]
    data = np.frombuffer(b"\0\0".join(pages), np.uint8)
    if len(data) < 3:
        return {}
    ends = np.cumsum([len(p) + 2 for p in pages])
    found: list[np.ndarray] = []
    places: list[np.ndarray] = []
    for start in range(0, len(data) - 2, 1 << 20):
        part = data[start:start + (1 << 20) + 2].astype(np.int32)
        codes = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        hit = np.flatnonzero(wanted[codes])
        found.append(codes[hit])
        places.append(np.searchsorted(ends, hit + start, side="right"))
    pairs = np.unique(np.concatenate(found).astype(np.int64) * len(texts) + np.concatenate(places))
    codes, docs = pairs // len(texts), pairs % len(texts)
    cuts = np.flatnonzero(np.diff(codes)) + 1
    return {int(c[0]): d for c, d in zip(np.split(codes, cuts), np.split(docs, cuts)) if len(c)}


def candidates(query: Query, index: dict[int, np.ndarray], count: int) -> np.ndarray:
    """Positions of the documents that satisfy a trigram query; all of them for an empty query."""
    none = np.empty(0, np.int64)
    left = np.arange(count)
    for clause in query:
        either = none
        for trigrams in clause:
            both = None
            for t in trigrams:
                post = index.get(_code(t), none)
                both = post if both is None else np.intersect1d(both, post, assume_unique=True)
            either = np.union1d(either, both)
        left = np.intersect1d(left, either, assume_unique=True)
    return left


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES + FORMAT_RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    spans is an array of (kind, start, end) ordered by start and then by the
    rules' order; positions count code points, the end exclusive. Per rule the
    leftmost non-overlapping matches count, and those whose measured group is
    too short are dropped. Null and empty texts have no spans; repeated rows
    come back as often as they are given.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.zeros(1 << 24, bool)
        wanted[[_code(t) for q in queries for clause in q for option in clause for t in option]] = True
        compiled = [re.compile(r.pattern, r.flags) for r in rules]
        for batch in batches:
            texts = batch["text"].tolist()
            index = postings(texts, wanted)
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for k, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
                for i in candidates(query, index, len(texts)).tolist():
                    spans[i] += [(m.start(), k, m.end()) for m in expression.finditer(texts[i])
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]})

    rows = with_workers(docs).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInPandas(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text (kind:start:end, comma-joined), and the SHA-256 of those of RULES.

    n_formats counts the spans of FORMAT_RULES, which the digest leaves out.
    """
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans"), (F.size("spans") - F.size(base)).cast("long").alias("n_formats"))
