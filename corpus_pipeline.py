"""Cleans a corpus for training: toxic texts, repeated passages, near duplicates and benchmark leaks go, the rest is encoded.

Every stage takes (spark, docs, tables_dir) and works on all rows the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evcharge.llm.common import stored
from evcharge.llm.line_dedup import without_repeated_passages
from evcharge.llm.pieces import encode_pieces, load_vocabulary
from evcharge.llm.simhash import without_near_duplicates
from evcharge.llm.templates import without_contaminated
from evcharge.llm.toxicity import without_toxic
from evcharge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return without_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of four-word shingles lie within four bits."""
    return without_near_duplicates(docs, words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_pieces(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
