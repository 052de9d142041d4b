"""Live station state jobs: the event stream tracker and its enrichment with outlooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evcharge.functions.timecols import add_hours, timestamp_literal
from evcharge.operators import congestion, occupancy
from evcharge.plans.common import tables
from evcharge.session import new_work_path, use_utc
from evcharge.streaming.live_state import latest_lists, run_live_state, station_occupancy
from evcharge.streaming.occupancy_history import occupancy_history, plugged_in_at, run_occupancy_history


# The live feed begins here and covers two weeks.
FEED_START = "2024-12-18 00:00:00"
FEED_HOURS = 336


def event_stream(spark: SparkSession, feed_path: str) -> DataFrame:
    """The events at ``feed_path`` as a stream."""
    schema = spark.read.parquet(feed_path).schema
    # A file stream source lists a folder or a glob; braces make a glob of this one name.
    folder, _, name = feed_path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).parquet(feed_path if "*" in feed_path else f"{folder}/{{{name}}}")


def live_state_from_feed(spark: SparkSession, feed_path: str, capacity: DataFrame,
                         work: str | None = None) -> DataFrame:
    """Stream the events at ``feed_path`` through the tracker and return occupancy at the latest event time.

    The stream's checkpoint and micro-batch outputs live under ``work`` (a new
    folder under the shared work folder by default); running again with the
    same ``work`` resumes from the checkpoint and only reads new files.
    """
    use_utc(spark)
    work = work or new_work_path(spark, "live_state")
    run_live_state(spark, event_stream(spark, feed_path), f"{work}/lists", f"{work}/checkpoint")
    lists = latest_lists(spark.read.parquet(f"{work}/lists"))
    now = lists.select(F.max("max_event_time")).scalar()
    return station_occupancy(lists, capacity, now)


def live_station_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy of every station in the live feed at its latest event, kept by a stateful stream."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    capacity = occupancy.station_capacity(sessions)
    return live_state_from_feed(spark, f"{tables_dir.rstrip('/')}/session_feed.parquet", capacity)


def enrich_live_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live state with a six-hour outlook; stations the stream has not seen take profile predictions.

    One row per station seen by the stream or the profiles. ``source`` is
    'live' for streamed stations and 'profile' for the fallback. Outlook and
    fallback start in the hour of the feed's latest event.
    """
    sessions, feed = tables(spark, tables_dir, "charge_sessions", "session_feed")
    capacity = occupancy.station_capacity(sessions)
    profile = occupancy.weekly_occupancy_profile(sessions)
    live = live_state_from_feed(spark, f"{tables_dir.rstrip('/')}/session_feed.parquet", capacity)
    pred = congestion.predict_congestion(capacity, profile, feed.select(F.max("event_time")).scalar())
    fallback = pred.join(live.select("station_id"), "station_id", "left_anti").select(
        "station_id", F.col("capacity").alias("total"), F.col("occupied").cast("long").alias("active"),
        F.col("available").cast("long").alias("available"), F.col("congestion_pct").alias("occupancy_pct"),
        "level", F.col("wait_minutes").cast("long").alias("wait_minutes"), F.lit("profile").alias("source"))
    state = live.withColumn("source", F.lit("live")).unionByName(fallback)
    outlook = pred.select("station_id", "outlook")
    return state.join(outlook, "station_id", "left")


def live_state_outlook_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well six-hour outlooks, issued every hour of the live feed, foretold the occupancy it then showed.

    Profile and capacity come from sessions that had ended when the feed began.
    """
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    start = timestamp_literal(FEED_START)
    known = sessions.filter(F.col("disconnect_time") <= start)
    issued = F.explode(F.sequence(start, add_hours(start, FEED_HOURS - 6), F.expr("INTERVAL 1 HOUR")))
    outlook = congestion.station_outlook(occupancy.station_capacity(known), occupancy.weekly_occupancy_profile(known), issued)
    return congestion.outlook_accuracy(outlook, live_occupancy_history_job(spark, tables_dir))


def live_occupancy_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's occupancy in each hour of the live feed, vehicles plugged in before it included.

    The stream starts from the stored sessions that cover the feed's first hour.
    """
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    start, work = timestamp_literal(FEED_START), new_work_path(spark, "occupancy_history")
    events = event_stream(spark, f"{tables_dir.rstrip('/')}/session_feed.parquet")
    run_occupancy_history(spark, events, plugged_in_at(sessions, start), start, FEED_HOURS, work)
    return occupancy_history(spark.read.parquet(f"{work}/changes"), occupancy.station_capacity(sessions), start, FEED_HOURS)
