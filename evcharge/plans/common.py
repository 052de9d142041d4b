"""Shared inputs of the jobs: tables, default instants and derived building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evcharge.functions.timecols import add_hours, timestamp_literal
from evcharge.session import use_utc
from evcharge.sources.tables import read_table

# The instant the congestion jobs answer for: 2024-01-15 12:00 UTC.
AS_OF = "2024-01-15 12:00:00"


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``tables_dir`` with the session set to UTC."""
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def as_of_col(as_of: str = AS_OF, hours_ahead: int = 0):
    """The target instant as a timestamp Column."""
    return add_hours(timestamp_literal(as_of), hours_ahead)
