"""Scans of the Parquet tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown: a job that selects
    two columns and filters on one reads only those from storage.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_exists_with_rows(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table exists at ``path`` and holds at least one row."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return False
    return not df.isEmpty()
