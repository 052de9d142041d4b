"""Driver requests, merges by date and outlook accuracy, checked against plain versions of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from evcharge.functions.timecols import add_hours, timestamp_literal
from evcharge.operators import congestion, occupancy
from evcharge.operators.driver_requests import driver_request_fulfilment, user_input_entries
from evcharge.plans import live
from evcharge.session import checkpoint_root, local_path
from evcharge.sources import store


def test_numbers_keep_their_text(spark):
    texts = ['[{"a": 1.10, "b":1e3,"c":"x: 5, \\"7.50\\", 8.0","d":true,"e": -0.50}]', '[{"a":01}]', '[{"a":{"b":2}}]', '[{"a":1},{"a":2.0}] ', '{"a":1}', None, "[]",
             "[" + ",".join(['{"userID": 12.0, "note": "a, 5.0, b"}'] * 300) + "]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["e"] for r in rows.select("i", user_input_entries(F.col("t")).alias("e")).collect()}
    assert got[0] == [{"a": "1.10", "b": "1e3", "c": 'x: 5, "7.50", 8.0', "d": "true", "e": "-0.50"}]
    assert got[1] == got[4] == got[5] == got[6] == [] and got[2] == [{"a": '{"b":2}'}] and got[3] == [{"a": "1"}, {"a": "2.0"}]
    assert got[7] == [{"userID": "12.0", "note": "a, 5.0, b"}] * 300


def test_fulfilment_by_hand(spark):
    """The requests are made up for this test."""
    at = lambda h: dt.datetime(2024, 1, 4, h, tzinfo=dt.timezone.utc)
    ask = lambda kwh, leave: json.dumps([{"kWhRequested": "99"}, {"kWhRequested": kwh, "requestedDeparture": leave}])
    rows = [("A", 10.0, at(9), ask(" 8 ", "Thu, 04 Jan 2024 08:00:00 GMT")), ("A", 5.0, at(7), ask(8, "2024-01-04 08:00:00")), ("A", float("nan"), None, ask("8", "oops")),
            ("A", 4.0, None, ask("-1", None)), ("B", 4.0, at(9), "[]"), ("C", 4.0, at(9), '[{"kwhrequested": "3"}]'), (None, 4.0, at(9), ask("1", "x"))]
    table = spark.createDataFrame(rows, "station_id string, kwh_delivered double, disconnect_time timestamp, user_inputs string")
    got = {r[0]: tuple(r)[1:] for r in driver_request_fulfilment(table).collect()}
    assert got == {"A": (2, 16.0, 15.0, 1, 2, 1, 0.0), "C": (0, None, None, 0, 0, 0, None)}


def test_changed_predictions(spark):
    schema = "station_id string, expected_sessions double, capacity int, congestion_pct int, level string"
    old = spark.createDataFrame([("a", 1.0, 2, 50, "Moderate"), ("b", 1.0, 2, 50, "Moderate"), ("c", 1.0, 2, 50, "Moderate")], schema)
    new = spark.createDataFrame([("a", 1.2, 2, 50, "Moderate"), ("b", 1.0, 3, 33, "Low"), ("d", 1.0, 2, 50, "Moderate")], schema)
    assert {r["station_id"]: r["changed"] for r in congestion.changed_predictions(old, new).collect()} == {"a": False, "b": True, "c": True, "d": True}


def test_date_that_loses_its_last_session(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day, 9, tzinfo=dt.timezone.utc)
    row = lambda i, day: (i, "1", None, "A", at(day) if day else None, at(day) if day else None, None, 3.0, None)
    schema = "session_id string, site_id string, user_id string, station_id string, connection_time timestamp, disconnect_time timestamp, done_charging_time timestamp, kwh_delivered double, user_inputs string"
    path = str(tmp_path / "store")
    store.create_store(spark.createDataFrame([row("a", 1), row("b", 2), row("c", None), row("d", 3), row("d", 3)], schema), path)
    landed = [("landing/2024-02-01/x.csv", n, *row(i, day), None) for n, (i, day) in enumerate([("a", 2), ("c", 5), ("d", 4)])]
    typed = spark.createDataFrame(landed, f"file_name string, line_no long, {schema}, reject_reason string")
    store.merge_into_store(typed, path)
    got = sorted((r["session_id"], r["connection_date"].day) for r in store.read_store(spark, path).collect())
    assert got == [("a", 2), ("b", 2), ("c", 5), ("d", 4)]


def test_merge_does_not_copy_the_sessions_it_keeps(spark, tmp_path):
    """One landed line on each date rewrites all dates, but only landed sessions are stored in between. All sessions are made up."""
    size = lambda folder: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 4 * 86_400)
    null = F.lit(None).cast("string")
    made = lambda n, kwh: spark.range(n).select(
        F.col("id").cast("string").alias("session_id"), F.lit("1").alias("site_id"), null.alias("user_id"), F.lit("A").alias("station_id"), at.alias("connection_time"),
        at.alias("disconnect_time"), F.lit(None).cast("timestamp").alias("done_charging_time"), F.lit(kwh).alias("kwh_delivered"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("user_inputs"))
    path = str(tmp_path / "store")
    store.create_store(made(8000, 1.0), path)
    typed = made(4, 2.0).withColumns({"file_name": F.lit("a.csv"), "line_no": F.col("session_id").cast("long"), "reject_reason": null})
    root = local_path(checkpoint_root(spark))
    before = size(root)
    store.merge_into_store(typed, path)
    assert size(root) - before < 400_000  # the texts of all sessions have 4 MB
    got = store.read_store(spark, path)
    assert {(r[0], r[1]) for r in got.groupBy("kwh_delivered").count().collect()} == {(1.0, 7996), (2.0, 4)}


def test_merge_sees_a_value_that_moved_to_another_column(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc)
    schema = "session_id string, site_id string, user_id string, station_id string, connection_time timestamp, disconnect_time timestamp, done_charging_time timestamp, kwh_delivered double, user_inputs string"
    path = str(tmp_path / "store")
    store.create_store(spark.createDataFrame([("a", "1", None, "A", at, at, None, 3.0, None)], schema), path)
    landed = ("x.csv", 1, "a", None, "1", "A", at, None, at, 3.0, None, None)
    store.merge_into_store(spark.createDataFrame([landed], f"file_name string, line_no long, {schema}, reject_reason string"), path)
    assert [tuple(r)[:9] for r in store.read_store(spark, path).select("site_id", "user_id", F.col("disconnect_time").isNull(), F.col("done_charging_time").isNull()).collect()] == [(None, "1", True, False)]


def test_outlook_accuracy_equals_a_loop(spark, sf0001):
    got = live.live_state_outlook_accuracy_job(spark, sf0001).toPandas().set_index(["station_id", "offset"])
    start = timestamp_literal(live.FEED_START)
    known = spark.read.parquet(f"{sf0001}/charge_sessions.parquet").filter(F.col("disconnect_time") <= start)
    capacity, profile = occupancy.station_capacity(known), occupancy.weekly_occupancy_profile(known)
    seen = {(r["station_id"], r["hour_ts"]): r["active"] for r in live.live_occupancy_history_job(spark, sf0001).collect()}
    errors = collections.defaultdict(list)
    every = congestion.station_outlook(capacity, profile, F.explode(F.sequence(start, add_hours(start, 330), F.expr("INTERVAL 1 HOUR")))).collect()
    for r in every:
        if (r["station_id"], r["slot_time"]) in seen:
            observed = int(min(100, seen[r["station_id"], r["slot_time"]] / r["capacity"] * 100))
            errors[r["station_id"], r["offset"]].append((r["pct"], observed))
    once = congestion.station_outlook(capacity, profile, add_hours(start, 7)).collect()
    assert set(once) <= set(every) and len(every) == 331 * len(once)
    assert set(errors) == set(got.index)
    for key, pairs in errors.items():
        gaps = [a - b for a, b in pairs]
        assert got.loc[key, "n_outlooks"] == 331
        assert got.loc[key, "mean_error"] == pytest.approx(sum(gaps) / 331)
        assert got.loc[key, "rmse"] == pytest.approx((sum(g * g for g in gaps) / 331) ** 0.5)
        level = lambda p: (p >= 40) + (p >= 70)
        assert got.loc[key, "level_match_share"] == pytest.approx(sum(level(a) == level(b) for a, b in pairs) / 331)
