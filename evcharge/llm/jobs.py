"""The text and vector operators applied to a folder of tables.

Each job takes a session and the folder and returns a DataFrame. The folder
holds documents (doc_id, text), labels (doc_id, toxic), benchmark (item_id,
text) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from evcharge.llm import ngram_lm, pieces, run_index, secret_scan, simhash, templates, token_alignment, toxicity, vector_search, whitening
from evcharge.llm.line_dedup import without_repeated_passages
from evcharge.sources.tables import read_table


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return templates.contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document holds."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicate_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, spans and their digest."""
    return secret_scan.secret_digest(secret_scan.find_secrets(read_table(spark, tables_dir, "documents")))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under an interpolated bigram model and under unigram counts."""
    return ngram_lm.score_documents(read_table(spark, tables_dir, "documents"))


def encode_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to the same text."""
    return pieces.encode_pieces(read_table(spark, tables_dir, "documents"), pieces.load_vocabulary())


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def top_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product."""
    vectors = vector_search.quantised(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 1024)
    found = vector_search.top_k_inner_products(vectors.where("id % 100 = 0"), vectors, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest principal components, each scaled to variance 1."""
    vectors = vector_search.quantised(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 64)
    # Entries are kept positive, as whole numbers around one million.
    rows = vectors.select("id", F.transform("v", lambda x: x + 1_000_000).alias("x"))
    return whitening.whiten_vectors(rows, components=16).withColumnRenamed("id", "vec_id")


def aligned_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), token_alignment.load_tokenizers())


def long_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of what is left."""
    return run_index.repeat_digest(run_index.without_long_repeats(read_table(spark, tables_dir, "documents"), min_bytes=50))
