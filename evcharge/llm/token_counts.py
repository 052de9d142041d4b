"""Token counts of documents in flat token files without an index.

A flat file is nothing but token ids of a fixed width, documents closed by a
separator id. Files are read in blocks; each block is searched for separators at
once, and documents that reach over block or file borders are put together with
a prefix scan over the blocks' sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from evcharge.llm.common import stored, with_workers

BLOCK_TOKENS = 1 << 22


def separators(data: np.ndarray, separator: int) -> np.ndarray:
    """Positions of the separator in a block."""
    return np.flatnonzero(data == separator)


def document_token_counts(spark: SparkSession, path: str, separator: int, width: int = 2) -> DataFrame:
    """(doc_no, start, n_tokens) for every document in the token files under ``path``.

    Files follow each other in the order of their names; ids are little-endian
    and ``width`` bytes wide. start is the position of the first token in the
    whole sequence, n_tokens leaves the separator out (0 for an empty document).
    Tokens behind the last separator are a last document. A file must fit a task
    (the limit of Spark's binary reader is 2 GB); an empty folder gives no rows.
    """
    schema = "path string, block int, size long, ends array<int>"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                tokens = np.frombuffer(content, f"<u{width}", len(content) // width)
                for block, start in enumerate(range(0, len(tokens), BLOCK_TOKENS)):
                    part = tokens[start:start + BLOCK_TOKENS]
                    yield pd.DataFrame({"path": [name], "block": [block], "size": [len(part)], "ends": [separators(part, separator)]})

    files = with_workers(spark.read.format("binaryFile").load(path)).select("path", "content")
    blocks = stored(files.mapInPandas(scan, schema), "separators")
    # One row per block: sizes before it, documents closed before it, and where the open document began.
    sizes = blocks.select("path", "block", "size", F.size("ends").cast("long").alias("closed"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    scanned = sizes.select("path", "block", "offset", "size", "last", "closed", F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("doc_no"),
                           F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(before), F.lit(0)).alias("open_from"))
    ended = scanned.join(blocks.select("path", "block", "ends"), ["path", "block"])
    start = lambda i: F.when(i == 0, F.col("open_from")).otherwise(F.col("offset") + F.get("ends", i - 1) + 1)
    spans = F.transform("ends", lambda e, i: F.struct(start(i).alias("start"), (F.col("offset") + e).alias("end")))
    docs = ended.select("doc_no", F.posexplode(spans).alias("i", "span")).select(
        (F.col("doc_no") + F.col("i")).alias("doc_no"), F.col("span.start").alias("start"), F.col("span.end").alias("end"))
    behind = F.max(F.greatest("open_from", F.coalesce(F.col("offset") + F.col("last") + 1, F.lit(0))))
    rest = scanned.agg(F.max(F.col("doc_no") + F.col("closed")).alias("doc_no"), behind.alias("start"), F.sum("size").alias("end")).where("start < end")
    return docs.unionByName(rest).select("doc_no", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
