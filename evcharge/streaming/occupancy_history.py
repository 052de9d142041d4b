"""Hourly occupancy history from a stream of session events that starts with vehicles already plugged in.

State keeps, per session, its newest event and the stays it is counted for. The
sessions plugged in when the feed begins enter the stream first, as a second
source, and stand until the feed names them. Whenever an event changes a stay,
the stream emits the old one with -1 and the new one with +1. The sink turns these
into changes of hourly counts and stores them under the batch id, so a late event
corrects hours written long before, and a batch replayed after a failure
overwrites its own changes. An hour's occupancy is the sum of its changes.

A session's state is never dropped, because an event may be late by any time; it
is one small entry per session.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from evcharge.functions.scoring import congestion_level
from evcharge.functions.timecols import US_PER_HOUR
from evcharge.session import ship_package

EVENT_FIELDS = ["event_time", "event_id", "expected_end", "connection_time", "station_id"]
CHANGE_FIELDS = ["station_id", "since", "until", "change"]
CHANGE_SCHEMA = "station_id: string, since: long, until: long, change: int"
STATE_SCHEMA = "sessions string"
# A million sessions are about 60 a group.
GROUPS = 16384
INITIAL_SCHEMA = "session_id string, station_id string, connection_time timestamp, expected_end timestamp"


def plugged_in_at(sessions: DataFrame, start: Column) -> DataFrame:
    """(session_id, station_id, connection_time, expected_end) of stored sessions plugged in at ``start``.

    A session stays at a station until the latest end of its rows that cover
    ``start``; connection_time is ``start`` itself.
    """
    covers = F.col("station_id").isNotNull() & (F.col("connection_time") <= start) & (start < F.col("disconnect_time"))
    return sessions.filter(covers).groupBy("session_id", "station_id").agg(F.max("disconnect_time").alias("expected_end")).select(
        "session_id", "station_id", start.alias("connection_time"), "expected_end")


def _rank(event: list) -> list:
    """Sort key of [event_time, event_id, expected_end, connection_time, station_id], nulls lowest."""
    return [(value is not None, value) if value is not None else (False,) for value in event]


def _update_session(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new rows of a group of sessions; emit stays that ended to count with -1 and the new ones with +1."""
    sessions = {session: (newest, stays) for session, newest, stays in json.loads(state.get[0])} if state.exists else {}
    held, stations = {}, {}
    for batch in batches:
        for row in map(json.loads, batch["row"].tolist()):
            session, event = row.get("session_id"), [row.get(c) for c in EVENT_FIELDS]
            newest, stays = sessions.get(session, (None, []))
            held.setdefault(session, stays)
            _, event_id, until, since, station = event
            stay = [[station, since, until]] if None not in (station, since, until) and since < until else []
            if event_id is None:
                stays = stays + [s for s in stay if s not in stays] if newest is None else stays
            else:
                stations[station] = None
                if newest is None or _rank(event) > _rank(newest):
                    newest, stays = event, stay
            sessions[session] = newest, stays
    state.update((json.dumps([(session, *known) for session, known in sessions.items()]),))
    changes = []
    for session, before in held.items():
        stays = sessions[session][1]
        changes += [(*s, -1) for s in before if s not in stays] + [(*s, 1) for s in stays if s not in before]
    # A station is part of the history from its first event on, even if no stay counts there.
    changes += [(s, None, None, 0) for s in stations if s is not None]
    yield pd.DataFrame({"changes": [json.dumps([dict(zip(CHANGE_FIELDS, c)) for c in changes])]})


def stay_changes(events: DataFrame, initial: DataFrame) -> DataFrame:
    """Streaming changes of stays (station_id, since, until, change), times in epoch microseconds.

    Pandas spends far more time on a group, and on each of its columns, than on a
    session's few values. Sessions are therefore kept in ``GROUPS`` groups by the
    hash of their id, and rows and changes pass as one text column.
    """
    ship_package(events.sparkSession)
    micros = [F.unix_micros(c).alias(c) for c in ("expected_end", "connection_time")]
    group = F.pmod(F.xxhash64("session_id"), F.lit(GROUPS)).alias("sessions")
    fed = events.select(group, F.to_json(F.struct("session_id", F.unix_micros("event_time").alias("event_time"), "event_id", *micros, "station_id")).alias("row"))
    stored = initial.select(group, F.to_json(F.struct("session_id", *micros, "station_id")).alias("row"))
    changes = fed.unionByName(stored).groupBy("sessions").applyInPandasWithState(
        _update_session, "changes string", STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return changes.select(F.inline(F.from_json("changes", f"array<struct<{CHANGE_SCHEMA}>>")))


def hourly_changes(changes: DataFrame, start: Column, hours: int) -> DataFrame:
    """(station_id, hour_ts, change): how many stays more or fewer cover each full hour from ``start`` on.

    Stations without a covered hour keep one row with a null hour.
    """
    begin = F.unix_micros(start)
    first = F.greatest(F.ceil((F.col("since") - begin) / US_PER_HOUR), F.lit(0))
    last = F.least(F.ceil((F.col("until") - begin) / US_PER_HOUR), F.lit(hours)) - 1
    covered = F.when(first <= last, F.sequence(first, last))
    spread = changes.select("station_id", "change", F.explode_outer(covered).alias("hour"))
    hour_ts = F.timestamp_micros(begin + F.col("hour") * US_PER_HOUR)
    return spread.groupBy("station_id", hour_ts.alias("hour_ts")).agg(F.sum("change").alias("change"))


def run_occupancy_history(spark: SparkSession, events: DataFrame, initial: DataFrame, start: Column, hours: int, work: str) -> None:
    """Stream the available events into the table of hourly changes at ``<work>/changes``.

    ``initial`` is stored in the work folder by the first run; later runs with the
    same folder resume from its checkpoint and read only new events.
    """
    initial.write.mode("ignore").parquet(f"{work}/initial")
    plugged_in = spark.readStream.schema(INITIAL_SCHEMA).parquet(f"{work}/initial")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_changes(batch, start, hours).write.mode("overwrite").parquet(f"{work}/changes/batch_id={batch_id}")

    query = (stay_changes(events, plugged_in).writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def occupancy_history(changes: DataFrame, capacity: DataFrame, start: Column, hours: int, default_total: int = 2) -> DataFrame:
    """Occupancy of every station of the history in each full hour: (station_id, hour_ts, total, active, available, occupancy_pct, level)."""
    every = changes.select("station_id").distinct().join(capacity.select("station_id", "live_capacity"), "station_id", "left").select(
        "station_id", F.coalesce("live_capacity", F.lit(default_total)).cast("int").alias("total"),
        F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
    counts = changes.filter("hour_ts is not null").groupBy("station_id", "hour_ts").agg(F.sum("change").alias("active"))
    grid = every.withColumn("hour_ts", F.timestamp_micros(F.unix_micros(start) + F.col("hour") * US_PER_HOUR))
    active = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    pct = F.least(F.lit(100), F.floor(active / F.col("total") * 100.0)).cast("int")
    return grid.join(counts, ["station_id", "hour_ts"], "left").select(
        "station_id", "hour_ts", "total", active.alias("active"), F.greatest(F.col("total") - active, F.lit(0)).cast("long").alias("available"),
        pct.alias("occupancy_pct"), congestion_level(pct).alias("level"))
