"""Start-up load of sessions for the services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evcharge.sources.uploads import type_session_uploads

SERVICE_COLUMNS = [
    "station_id", "user_id", "site_id", "connection_time", "disconnect_time",
    "done_charging_time", "kwh_delivered",
]


def session_columns(df: DataFrame) -> DataFrame:
    """Project sessions to the service columns, with a NaN kWh as null."""
    kwh = F.when(F.isnan("kwh_delivered"), F.lit(None).cast("double")).otherwise(F.col("kwh_delivered"))
    return df.select(*[kwh.alias(c) if c == "kwh_delivered" else F.col(c) for c in SERVICE_COLUMNS])


def load_sessions_with_fallback(stored: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """The stored sessions when the store has a row, else every landed line typed.

    No row is filtered either way; ``source`` says which one was read.
    """
    if not stored.isEmpty():
        return session_columns(stored).withColumn("source", F.lit("store"))
    return session_columns(type_session_uploads(landed_lines)).withColumn("source", F.lit("landing"))
