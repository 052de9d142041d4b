"""Live station state from a stream of session events.

Each event says a session started, had its expected end corrected, or ended.
Per station, state keeps every known session's latest event: the one with the
greatest event time, ties to the greatest event id. Taking a maximum makes a
duplicate delivery harmless, and a late event only wins when it is newer.

Sessions leave the state through event-time timers: once the watermark
passes a session's expected end (or an 'end' event's time) it can no longer
become active, so quiet stations are pruned too. Every time a station's
state changes the stream emits the station's full session list; a
``foreachBatch`` sink stores each micro-batch under its batch id, so a batch
replayed after a failure overwrites its own output and the checkpoint
resumes without double counting. Occupancy at an instant is then a small
batch step over the latest list of each station.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from evcharge.functions.scoring import congestion_level
from evcharge.functions.timecols import minutes_between
from evcharge.session import ship_package

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("connection_time", T.TimestampType()),
    T.StructField("expected_end", T.TimestampType()),
    T.StructField("max_event_time", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("sessions", T.StringType()),
    T.StructField("max_event_us", T.LongType()),
])
EVENT_COLUMNS = ["event_id", "session_id", "station_id", "event_type", "event_time", "connection_time",
                 "expected_end"]


def _us(ts) -> int | None:
    if ts is None or pd.isna(ts):
        return None
    return int(pd.Timestamp(ts).value // 1000)


def _ts(us):
    return None if us is None else pd.Timestamp(us * 1000, unit="ns")


def _update_station(key, batches, state):
    """Merge a station's new events into its session map, prune expired sessions, emit the map."""
    station = key[0]
    if state.exists:
        stored, max_us = state.get
        sessions = json.loads(stored)
    else:
        sessions, max_us = {}, None
    if not state.hasTimedOut:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                ev = [_us(row.event_time), int(row.event_id), row.event_type, _us(row.connection_time),
                      _us(row.expected_end)]
                cur = sessions.get(row.session_id)
                if cur is None or (ev[0], ev[1]) > (cur[0], cur[1]):
                    sessions[row.session_id] = ev
                if ev[0] is not None and (max_us is None or ev[0] > max_us):
                    max_us = ev[0]
    watermark_us = state.getCurrentWatermarkMs() * 1000
    # A session can be forgotten once its end and its latest event are behind the
    # watermark: an older event, which that one overrules, can then no longer come.
    over = {sid: ev[0] if ev[2] == "end" or ev[4] is None else max(ev[0], ev[4]) if ev[0] is not None else ev[4]
            for sid, ev in sessions.items() if ev[2] == "end" or ev[4] is not None}
    sessions = {sid: ev for sid, ev in sessions.items() if over.get(sid) is None or over[sid] > watermark_us}
    state.update((json.dumps(sessions), max_us))
    deadlines = [over[sid] for sid in sessions if over.get(sid) is not None]
    if deadlines:
        state.setTimeoutTimestamp(max(min(deadlines) // 1000 + 1, watermark_us // 1000 + 1))
    rows = [{"station_id": station, "session_id": sid, "event_type": ev[2], "event_time": _ts(ev[0]),
             "event_id": ev[1], "connection_time": _ts(ev[3]), "expected_end": _ts(ev[4]),
             "max_event_time": _ts(max_us)} for sid, ev in sessions.items()]
    if not rows:
        rows = [{"station_id": station, "session_id": None, "event_type": None, "event_time": None,
                 "event_id": None, "connection_time": None, "expected_end": None, "max_event_time": _ts(max_us)}]
    yield pd.DataFrame(rows, columns=SNAPSHOT_SCHEMA.fieldNames())


def track_station_sessions(events: DataFrame, watermark: str = "4 hours") -> DataFrame:
    """Streaming per-station session lists (update mode), one list per changed station and batch."""
    ship_package(events.sparkSession)
    return (events.select(*EVENT_COLUMNS).withWatermark("event_time", watermark)
            .groupBy("station_id")
            .applyInPandasWithState(_update_station, SNAPSHOT_SCHEMA, STATE_SCHEMA, "update",
                                    GroupStateTimeout.EventTimeTimeout))


def run_live_state(spark: SparkSession, events: DataFrame, sink_path: str, checkpoint: str,
                   watermark: str = "4 hours") -> None:
    """Run the tracker over the available events and store each batch's lists under its batch id."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{sink_path}/batch_id={batch_id}")

    query = (track_station_sessions(events, watermark).writeStream
             .outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_lists(snapshots: DataFrame) -> DataFrame:
    """Each station's most recent session list from the stored micro-batch outputs."""
    latest = snapshots.groupBy("station_id").agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(latest, ["station_id", "batch_id"])


def station_occupancy(lists: DataFrame, capacity: DataFrame, now: Column, default_total: int = 2) -> DataFrame:
    """Occupancy of every listed station at ``now`` from its session list.

    Active: latest event not 'end' and connection <= now < expected end.
    total = live capacity (``default_total`` without usable sessions);
    occupancy_pct = min(100, floor(active / total * 100)); wait = 0 when a
    charger is free, else whole minutes to the earliest active expected end.
    """
    active = (F.col("session_id").isNotNull() & (F.col("event_type") != "end")
              & (F.col("connection_time") <= now) & (now < F.col("expected_end")))
    per = lists.groupBy("station_id").agg(
        F.count_if(active).alias("active"), F.min(F.when(active, F.col("expected_end"))).alias("first_free"))
    j = per.join(capacity.select("station_id", "live_capacity"), "station_id", "left")
    total = F.coalesce(F.col("live_capacity"), F.lit(default_total)).cast("int")
    act = F.col("active").cast("long")
    avail = F.greatest(total - act, F.lit(0)).cast("long")
    pct = F.least(F.lit(100), F.floor(act / total * 100.0)).cast("int")
    wait = F.when(avail > 0, F.lit(0)).otherwise(F.floor(minutes_between(now, F.col("first_free")))).cast("long")
    return j.select("station_id", total.alias("total"), act.alias("active"), avail.alias("available"),
                    pct.alias("occupancy_pct"), congestion_level(pct).alias("level"), wait.alias("wait_minutes"))


def effective_events(events: DataFrame) -> DataFrame:
    """Batch twin of the tracker: each session's latest event (greatest event time, then event id)."""
    return events.groupBy("station_id", "session_id").agg(
        F.max_by(F.struct("event_type", "event_time", "event_id", "connection_time", "expected_end"),
                 F.struct("event_time", "event_id")).alias("e")).select("station_id", "session_id", "e.*")


def live_station_state_batch(events: DataFrame, capacity: DataFrame) -> DataFrame:
    """Occupancy at the latest event time computed in one batch job (for checks and backfills)."""
    now = events.select(F.max("event_time")).scalar()
    return station_occupancy(effective_events(events), capacity, now)
