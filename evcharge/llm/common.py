"""Shared steps of the text operators: stored intermediates and worker set-up."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from evcharge.session import new_work_path, ship_package

# Maps ASCII capitals to small letters and leaves every other byte alone.
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write an intermediate as Parquet in the shared work folder and read it back.

    Later steps then start from files that outlive any executor. With
    ``large_rows`` the size of a page is looked at after every row, not only
    after a hundred, so that a page never holds many rows of megabytes each.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.options(**{"parquet.page.size.row.check.min": 1} if large_rows else {}).parquet(path)
    return df.sparkSession.read.parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids`` (doc_id); rows with a null doc_id stay.

    The ids are written first: Spark then knows their size when it plans the
    join and moves the texts only if the ids are too many to send to every executor.
    """
    gone = stored(ids.select(F.col("doc_id").alias("__gone")).distinct(), name)
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """While it is open, queries that run hand rows to Python workers in batches of about ``size``.

    A batch stands in memory several times on its way. The default counts rows, however long their texts are.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def with_workers(df: DataFrame) -> DataFrame:
    """The same frame, with this package importable in the session's Python workers."""
    ship_package(df.sparkSession)
    return df


def sliced(batches: Iterator[pd.DataFrame], column: str, size: int) -> Iterator[pd.DataFrame]:
    """Rows in parts with about ``size`` characters or bytes in a column; a longer entry is a part of its own.

    What a worker derives from its rows then takes little memory, however many rows a batch has.
    """
    for batch in batches:
        part = np.cumsum(batch[column].map(len).to_numpy()) // size
        yield from (rows for _, rows in batch.groupby(part))


def whole_text(column: str = "text") -> Column:
    """The text, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def hash_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
