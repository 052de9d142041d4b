"""The live-state stream equals its batch twin across micro-batches, a restart and duplicate events."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evcharge.functions.timecols import timestamp_literal
from evcharge.operators import occupancy
from evcharge.plans import live
from evcharge.streaming import occupancy_history as history
from evcharge.streaming.live_state import (
    latest_lists,
    live_station_state_batch,
    run_live_state,
    station_occupancy,
)
from evcharge.streaming.occupancy_history import occupancy_history, plugged_in_at, run_occupancy_history


def write_chunks(src: str, dest: str, first: int, last: int, n_chunks: int) -> None:
    """Cut the feed into ``n_chunks`` files in table order and write chunks [first, last)."""
    table = pq.read_table(src)
    size = -(-table.num_rows // n_chunks)
    for i in range(first, last):
        path = os.path.join(dest, f"chunk_{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run(spark, source_dir, work, schema):
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)
    run_live_state(spark, events, f"{work}/lists", f"{work}/checkpoint")


def state(spark, work, capacity):
    lists = latest_lists(spark.read.parquet(f"{work}/lists"))
    now = lists.select(F.max("max_event_time")).scalar()
    return station_occupancy(lists, capacity, now)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_batch_across_restart(spark, sf001, tmp_path):
    feed_path = os.path.join(sf001, "session_feed.parquet")
    feed = spark.read.parquet(feed_path)
    capacity = occupancy.station_capacity(spark.read.parquet(os.path.join(sf001, "charge_sessions.parquet")))
    source = tmp_path / "feed"
    source.mkdir()
    work = str(tmp_path / "work")
    write_chunks(feed_path, str(source), 0, 3, 6)
    run(spark, str(source), work, feed.schema)
    # Restart from the same checkpoint with the remaining files.
    write_chunks(feed_path, str(source), 3, 6, 6)
    run(spark, str(source), work, feed.schema)
    got = rows(state(spark, work, capacity))
    assert got == rows(live_station_state_batch(feed, capacity))
    assert spark.read.parquet(f"{work}/lists").select("batch_id").distinct().count() >= 6
    # A run with nothing new changes nothing.
    run(spark, str(source), work, feed.schema)
    assert rows(state(spark, work, capacity)) == got


def test_duplicate_events_count_once(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "session_feed.parquet"))
    capacity = occupancy.station_capacity(spark.read.parquet(os.path.join(sf001, "charge_sessions.parquet")))
    doubled = feed.unionByName(feed)
    assert rows(live_station_state_batch(doubled, capacity)) == rows(live_station_state_batch(feed, capacity))


@pytest.mark.parametrize("folder", ["odd"])
def test_stream_on_odd_tables(spark, folder, tmp_path):
    from tests.conftest import data_root
    from evcharge.plans.live import live_state_from_feed

    d = os.path.join(data_root(), folder)
    capacity = occupancy.station_capacity(spark.read.parquet(os.path.join(d, "charge_sessions.parquet")))
    got = live_state_from_feed(spark, os.path.join(d, "session_feed.parquet"), capacity, work=str(tmp_path / "w"))
    want = live_station_state_batch(spark.read.parquet(os.path.join(d, "session_feed.parquet")), capacity)
    assert rows(got) == rows(want)


def test_a_session_passes_as_one_text_column():
    """Each column costs Pandas far more than the few values of a session, so there is one in and one out."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state, found = State(), []
    plugged_in = {"expected_end": 90, "connection_time": 10, "station_id": "a"}
    for row in (plugged_in, plugged_in | {"event_time": 5, "event_id": 1, "expected_end": 70}, {"event_time": 4, "event_id": 2, "station_id": "b"}):
        (out,) = history._update_session(("s",), iter([pd.DataFrame({"row": [json.dumps(row)]})]), state)
        assert out.shape == (1, 1)
        found.append([tuple(c.values()) for c in json.loads(out.iat[0, 0])])
    assert found == [[("a", 10, 90, 1)], [("a", 10, 90, -1), ("a", 10, 70, 1), ("a", None, None, 0)], [("b", None, None, 0)]]


def test_sessions_of_one_group_are_kept_apart(spark, monkeypatch, tmp_path):
    """With a single group every session still has its own newest event; groups do not grow in number with sessions."""
    monkeypatch.setattr(history, "GROUPS", 1)
    at = lambda hour: f"timestamp'2024-12-18 0{hour}:00:00'"
    event = "session_id string, station_id string, event_id long, event_time timestamp, connection_time timestamp, expected_end timestamp"
    rows = [f"select '{s}' session_id, 'a' station_id, {i}L event_id, {at(i)} event_time, {at(0)} connection_time, {at(until)} expected_end"
            for s, i, until in (("x", 1, 4), ("x", 2, 3), ("y", 1, 2))]
    spark.sql(" union all ".join(rows)).write.parquet(str(tmp_path / "feed"))
    events, start = spark.readStream.schema(event).parquet(str(tmp_path / "feed")), timestamp_literal(live.FEED_START)
    initial = spark.sql(f"select 'z' session_id, 'a' station_id, {at(0)} connection_time, {at(1)} expected_end")
    history.run_occupancy_history(spark, events, initial, start, 5, str(tmp_path / "work"))
    changes = spark.read.parquet(str(tmp_path / "work" / "changes"))
    counts = changes.filter("hour_ts is not null").groupBy("hour_ts").agg(F.sum("change").alias("n")).orderBy("hour_ts")
    assert [r.n for r in counts.collect() if r.n] == [3, 2, 1]


def test_occupancy_history_survives_shuffled_events_and_a_restart(spark, sf0001, tmp_path):
    """The whole feed in one batch gives the same history as shuffled files, each doubled, with a stop between."""
    start = timestamp_literal(live.FEED_START)
    sessions = spark.read.parquet(os.path.join(sf0001, "charge_sessions.parquet"))
    capacity, initial = occupancy.station_capacity(sessions), plugged_in_at(sessions, start)
    feed = pq.read_table(os.path.join(sf0001, "session_feed.parquet"))
    order = np.random.default_rng(4).permutation(np.repeat(np.arange(feed.num_rows), 2))
    shuffled = str(tmp_path / "shuffled.parquet")
    pq.write_table(feed.take(order), shuffled)
    schema = spark.read.parquet(shuffled).schema
    found = {}
    for name, path, cuts in (("whole", os.path.join(sf0001, "session_feed.parquet"), [(0, 1)]), ("cut", shuffled, [(0, 2), (2, 5), (5, 5)])):
        source = tmp_path / name
        source.mkdir()
        for first, last in cuts:
            write_chunks(path, str(source), first, last, cuts[-1][1])
            events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(source))
            run_occupancy_history(spark, events, initial, start, 336, str(tmp_path / f"{name}-work"))
        changes = spark.read.parquet(str(tmp_path / f"{name}-work" / "changes"))
        found[name] = rows(occupancy_history(changes, capacity, start, 336))
    assert changes.filter("change < 0").count() > 0  # later events did correct hours written before
    assert found["cut"] == found["whole"]


class StationState:
    """A stand-in for the stream's group state with a watermark the test moves."""

    def __init__(self):
        self.value, self.watermark, self.hasTimedOut = None, 0, False

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        self.deadline = at


def test_superseded_event_stays_superseded():
    import pandas as pd

    from evcharge.streaming.live_state import _update_station

    at = lambda hour: pd.Timestamp(f"2024-01-01 {hour:02d}:00")
    event = lambda i, kind, hour, end: pd.DataFrame([{
        "event_id": i, "session_id": "s", "event_type": kind, "event_time": at(hour), "connection_time": at(9), "expected_end": at(end)}])
    state = StationState()
    # At 12:00 the session is corrected to have ended at 10:00; its start of 11:00 arrives later.
    list(_update_station(("a",), [event(2, "update", 12, 10)], state))
    state.watermark = int(at(10).timestamp() * 1000) + 1_800_000
    list(_update_station(("a",), [], state))
    rows = pd.concat(_update_station(("a",), [event(1, "start", 11, 16)], state))
    assert rows["expected_end"].tolist() == [at(10)]
