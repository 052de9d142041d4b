"""Hand-worked cases on a small made-up day of sessions (Monday 2024-01-01, UTC).

The rows are invented for these tests: two stations, an exact repeat, a
zero-length stay, a bad connection time, zero energy and an open session.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evcharge.functions.timecols import timestamp_literal
from evcharge.operators import cleaning, congestion, evaluation, occupancy, series

SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("site_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("station_id", T.StringType()),
    T.StructField("connection_time", T.TimestampType()), T.StructField("disconnect_time", T.TimestampType()),
    T.StructField("done_charging_time", T.TimestampType()), T.StructField("kwh_delivered", T.DoubleType()),
    T.StructField("user_inputs", T.StringType()),
])


def at(hm: str | None):
    if hm is None:
        return None
    h, m = map(int, hm.split(":"))
    return dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc)


ROWS = [
    ("s1", "A", "08:15", "10:30", "09:15", 6.0),
    ("s2", "A", "08:45", "09:20", None, 3.5),
    ("s3", "B", "09:00", "10:00", "09:30", 10.0),
    ("s3", "B", "09:00", "10:00", "09:30", 10.0),
    ("s4", "B", "11:00", "11:00", "11:00", 1.0),
    ("s5", "A", None, "12:00", None, 4.0),
    ("s6", "B", "12:00", "13:00", None, 0.0),
    ("s7", "A", "14:00", None, None, 2.0),
]


@pytest.fixture(scope="module")
def day(spark):
    rows = [(sid, None, None, st, at(c), at(d), at(done), kwh, None) for sid, st, c, d, done, kwh in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleaning_profiles(day):
    assert cleaning.clean_sessions_dashboard(day).count() == 6
    assert cleaning.clean_sessions_congestion(day).count() == 5
    fc = cleaning.clean_sessions_forecast(day)
    assert sorted(r.session_id for r in fc.collect()) == ["s1", "s2", "s4"]


def test_forecast_quantile(day):
    base = cleaning.usable_sessions(cleaning.dedupe_sessions(day))
    q = base.select(F.percentile("kwh_delivered", 0.99)).first()[0]
    assert q == pytest.approx(9.88)


def test_idle_and_power(day):
    idle = by(cleaning.clean_sessions_congestion(day).dropDuplicates(["session_id"]), "session_id", "idle_hours")
    assert [idle[s] for s in ("s1", "s2", "s3", "s4")] == pytest.approx([1.25, 0.0, 0.5, 0.0])
    power = by(cleaning.clean_sessions_dashboard(day).dropDuplicates(["session_id"]), "session_id", "avg_power_kw")
    assert [power[s] for s in ("s1", "s2", "s3", "s4")] == pytest.approx([6.0, 6.0, 20.0, 100.0])


def test_occupancy_at_nine(spark, day):
    req = spark.createDataFrame([(1, at("09:00"), None)], "request_id long, requested_at timestamp, arrival_time timestamp")
    got = by(occupancy.occupancy_at_instants(day, req), "station_id", "active_sessions")
    assert got == {"A": 2, "B": 2}


def test_occupancy_of_repeated_rows_and_full_hours(spark):
    schema = "station_id string, connection_time timestamp, disconnect_time timestamp"
    stays = [("A", at("08:10"), at("10:00")), ("A", at("08:10"), at("10:00")), ("A", at("09:00"), at("09:30")), ("B", at("09:30"), at("09:30")),
             ("B", at("09:30"), at("11:45")), ("B", at("10:00"), at("09:00")), (None, at("08:00"), at("12:00")), ("C", None, at("12:00"))]
    asked = [(1, "08:10"), (1, "08:10"), (2, "09:00"), (3, "09:30"), (4, "10:00"), (None, "09:29"), (5, "11:45"), (6, "08:09")]
    requests = spark.createDataFrame([(i, at(t), None) for i, t in asked], "request_id long, requested_at timestamp, arrival_time timestamp")
    found = occupancy.occupancy_at_instants(spark.createDataFrame(stays, schema), requests)
    assert {(r.request_id, r.station_id): r.active_sessions for r in found.collect()} == {
        (1, "A"): 4, (2, "A"): 3, (3, "A"): 2, (3, "B"): 1, (4, "B"): 1, (None, "A"): 3}
    # The matches are the result: nothing moves or groups them.
    after_join = found._jdf.queryExecution().executedPlan().toString().split("Join")[0]
    assert "Exchange" not in after_join and "Aggregate" not in after_join


def test_wait_times_at_station_a(spark, day):
    reqs = spark.createDataFrame(
        [(i, at(t), "A", at(t)) for i, t in enumerate(["09:00", "09:15", "09:20", "10:30"])],
        "request_id long, requested_at timestamp, station_id string, arrival_time timestamp")
    got = {r.request_id: (r.wait_minutes, r.status) for r in occupancy.wait_times(day, reqs).collect()}
    assert got == {0: (20.0, "Busy"), 1: (5.0, "Available"), 2: (70.0, "Busy"), 3: (0.0, "Available")}


def test_profile_and_capacity(day):
    prof = occupancy.weekly_occupancy_profile(day).collect()
    cells = {(r.station_id, r.hour, r.weekday): r.avg_sessions for r in prof}
    assert cells == {("A", 8, 0): 2.0, ("A", 9, 0): 2.0, ("A", 10, 0): 1.0, ("B", 9, 0): 2.0}
    assert by(occupancy.station_capacity(day), "station_id", "capacity") == {"A": 2, "B": 3}


def test_predictions_at_eight(day):
    prof = occupancy.weekly_occupancy_profile(day)
    cap = occupancy.station_capacity(day)
    pred = {r.station_id: r for r in congestion.predict_congestion(cap, prof, timestamp_literal("2024-01-01 08:00:00")).collect()}
    a, b = pred["A"], pred["B"]
    assert (a.congestion_pct, a.level, a.wait_minutes, a.outlook) == (100, "Busy", 24, [100, 100, 50, 100, 100, 100])
    assert (b.congestion_pct, b.level, b.wait_minutes, b.outlook) == (66, "Moderate", 0, [66] * 6)


def test_unknown_station_defaults(spark, day):
    prof = occupancy.weekly_occupancy_profile(day)
    cap = spark.createDataFrame([("Z", 2, 2)], "station_id string, capacity int, live_capacity int")
    row = congestion.predict_congestion(cap, prof, timestamp_literal("2024-01-01 08:00:00")).first()
    assert (row.expected_sessions, row.congestion_pct, row.level, row.wait_minutes) == (1.0, 50, "Moderate", 0)


def test_network_outlook_at_eight(day):
    prof = occupancy.weekly_occupancy_profile(day)
    cap = occupancy.station_capacity(day)
    target = timestamp_literal("2024-01-01 08:00:00")
    rows = congestion.network_outlook(congestion.station_outlook(cap, prof, target), target).orderBy("offset").collect()
    assert [r.congestion_pct for r in rows] == [79, 79, 59, 79, 79, 79]
    assert [r.label for r in rows] == ["08 AM", "09 AM", "10 AM", "11 AM", "12 PM", "01 PM"]


def test_expanding_folds(spark):
    base = spark.range(10).select(
        F.timestamp_micros(F.col("id") * 3_600_000_000 + 1_704_067_200_000_000).alias("hour_ts"))
    tests = {r.fold: sorted(x for x in r.p) for r in series.expanding_folds(base).filter("role = 'test'")
             .groupBy("fold").agg(F.collect_list("position").alias("p")).collect()}
    assert tests == {0: [4, 5], 1: [6, 7], 2: [8, 9]}


def test_metrics_and_load_classes(spark):
    pairs = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0), (4.0, 5.0), (10.0, 8.0)], "actual double, predicted double")
    m = evaluation.regression_metrics(pairs).first()
    assert (m.rmse, m.mae, m.r2, m.mape) == (1.3229, 1.25, 0.875, 31.67)
    cells = evaluation.confusion_matrix(pairs)
    assert {(r.actual_class, r.predicted_class): r["count"] for r in cells.collect() if r["count"]} == {
        ("Low", "Moderate"): 1, ("Moderate", "Moderate"): 2, ("Busy", "Moderate"): 1}
    report = evaluation.classification_report(cells).first()
    assert math.isclose(report.balanced_accuracy, 1 / 3)
