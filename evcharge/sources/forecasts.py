"""Forecast runs: append a run partitioned by ``run_id`` and read back the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def next_run_id(spark: SparkSession, target: str) -> int:
    """One more than the greatest run id stored at ``target`` (1 for a new table)."""
    try:
        latest = spark.read.parquet(target).agg(F.max("run_id")).first()[0]
    except AnalysisException:
        latest = None
    return 1 if latest is None else int(latest) + 1


def save_forecast(df: DataFrame, target: str) -> None:
    """Append a run's rows to ``target``, partitioned by ``run_id``."""
    df.write.mode("append").partitionBy("run_id").parquet(target)


def latest_forecast(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the run with the highest ``run_id``.

    The filter is a scalar subquery on the partition column, so only the
    latest run's partition is scanned for the rows themselves.
    """
    runs = spark.read.parquet(target).withColumn("run_id", F.col("run_id").cast("long"))
    latest = runs.select(F.max("run_id")).scalar()
    return runs.filter(F.col("run_id") == latest)
