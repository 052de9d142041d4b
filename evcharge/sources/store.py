"""The store of sessions, partitioned by connection date, and merges that rewrite only the dates they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evcharge.functions.text import strip_ws
from evcharge.functions.timecols import utc_date
from evcharge.session import reuse
from evcharge.sources.tables import table_exists_with_rows
from evcharge.sources.uploads import SESSION_CSV_COLUMNS, winning_lines


# A date with more sessions than this is written by several tasks.
SESSIONS_PER_FILE = 200_000


def _write_dates(rows: DataFrame, path: str) -> None:
    """Replace the dates that ``rows`` hold, as one change after all rows are read and written."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("connection_date").parquet(path)


def create_store(sessions: DataFrame, path: str) -> None:
    """Write the sessions as a new store, unless ``path`` already holds one; a busy date is split over tasks by connection time."""
    if not table_exists_with_rows(sessions.sparkSession, path):
        rows = sessions.select(*SESSION_CSV_COLUMNS, utc_date(F.col("connection_time")).alias("connection_date"))
        _write_dates(rows.repartitionByRange("connection_date", "connection_time"), path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The sessions of the store. A date that lost its last session holds one row without an id, which is no session."""
    return spark.read.parquet(path).filter(F.col("session_id").isNotNull()).select(*SESSION_CSV_COLUMNS, "connection_date")


def merge_into_store(typed: DataFrame, path: str) -> None:
    """Replace stored sessions by their newest landed lines and add new ones.

    Lines without a session id are not merged. Sessions that the store already
    holds as landed are left alone, so merging the same lines again writes nothing.
    Ids, dates and hashes tell which sessions change; whole sessions move once,
    to the task that writes their date anew.
    """
    spark = typed.sparkSession
    stored = read_store(spark, path).withColumn("sid", strip_ws(F.col("session_id")))
    landed = winning_lines(typed.filter(F.col("session_id").isNotNull()))
    # The hash passes over nulls, so it is also told where they are.
    content = F.xxhash64(*SESSION_CSV_COLUMNS, *[F.col(c).isNull() for c in SESSION_CSV_COLUMNS])
    held = stored.select("sid", "connection_date", content.alias("content")).join(landed.select("sid"), "sid", "left_semi").groupBy("sid").agg(
        F.count(F.lit(1)).alias("rows"), F.first("content").alias("held"), F.collect_list(F.struct("connection_date")).alias("places"))
    known = (F.col("rows") == 1) & (content == F.col("held"))
    columns = ["sid", *SESSION_CSV_COLUMNS, "connection_date"]
    changed = reuse(landed.join(held, "sid", "left").filter(~F.coalesce(known, F.lit(False))).withColumn(
        "connection_date", utc_date(F.col("connection_time"))).select(*columns, "places"))
    if changed.isEmpty():
        return
    replaced = changed.select("sid", F.inline("places"))
    dates = _changed_dates(stored, replaced, changed)
    # A date that loses its last session keeps one row without an id.
    emptied = dates.filter("sessions = 0").select("connection_date")
    rows = stored.select(*columns, F.lit("stored").alias("kind"))
    for kind, more in (("replaced", replaced), ("landed", changed.select(*columns)), ("landed", emptied)):
        rows = rows.unionByName(more.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    day = dates.select(F.col("connection_date").alias("date"), "tasks")
    dealt = rows.join(F.broadcast(day), F.col("connection_date").eqNullSafe(F.col("date"))).withColumn(
        "task", F.pmod(F.xxhash64("sid"), F.col("tasks"))).drop("date", "tasks").repartition("connection_date", "task")
    gone = F.max(F.col("kind") == "replaced").over(Window.partitionBy("connection_date", "task", "sid"))
    left = dealt.withColumn("gone", gone).filter("kind = 'landed' or kind = 'stored' and not gone")
    _write_dates(left.select(*SESSION_CSV_COLUMNS, "connection_date"), path)


def _changed_dates(stored: DataFrame, replaced: DataFrame, landed: DataFrame) -> DataFrame:
    """(connection_date, sessions, tasks) of the dates that lose or get sessions: how many they then have, and the tasks that write them."""
    moves = replaced.select("connection_date", F.lit(-1).alias("n")).unionAll(landed.select("connection_date", F.lit(1).alias("n")))
    counts = moves.withColumn("moved", F.lit(True)).unionAll(stored.groupBy("connection_date").agg(F.count(F.lit(1)).alias("n")).withColumn("moved", F.lit(False)))
    return reuse(counts.groupBy("connection_date").agg(F.sum("n").alias("sessions"), F.max("moved").alias("moved")).filter("moved").select(
        "connection_date", "sessions", F.expr(f"sessions div {SESSIONS_PER_FILE} + 1").alias("tasks")))


def set_aside(typed: DataFrame) -> DataFrame:
    """The landed lines that are not merged, with the reason: no session id, or that for which ingest rejects them."""
    reason = F.coalesce("reject_reason", F.when(F.col("session_id").isNull(), F.lit("no_session_id")))
    return typed.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())
