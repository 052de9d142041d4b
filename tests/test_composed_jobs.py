"""Jobs without a fixed answer, checked against their verified parts and brute-force computations."""

from __future__ import annotations

import os

import numpy as np

import pytest

from evcharge.plans import congestion, forecasting, live, trips


def test_plan_trips_covers_every_trip(spark, sf001):
    plans = trips.plan_trips_job(spark, sf001).toPandas()
    resolved = trips.resolve_trip_places_job(spark, sf001).toPandas()
    ranked = trips.rank_trip_stops_job(spark, sf001).toPandas()
    reach = trips.trip_reachability_job(spark, sf001).toPandas()
    assert set(plans.trip_id) == set(resolved.trip_id)
    unresolved = set(resolved.trip_id[resolved.status != "ok"])
    assert set(plans.trip_id[plans.status == "unresolved"]) == unresolved
    planned = plans[plans.status == "ok"]
    assert len(planned) == len(ranked)
    key = ["trip_id", "id"]
    m = planned.merge(ranked, on=key, suffixes=("", "_r")).merge(reach, on=key, suffixes=("", "_x"))
    assert len(m) == len(ranked)
    assert (m["rank"] == m["rank_r"]).all() and (m.wait_minutes == m.wait_minutes_r).all()
    assert (m.reachable == m.reachable_x).all()
    no_stops = set(plans.trip_id[plans.status == "no_stations"])
    assert no_stops.isdisjoint(set(ranked.trip_id)) and not no_stops & unresolved
    assert (plans.groupby("trip_id").status.nunique() == 1).all()


def test_enrich_live_state_combines_stream_and_profiles(spark, sf001):
    enriched = live.enrich_live_state_job(spark, sf001).toPandas()
    state = live.live_station_state_job(spark, sf001).toPandas()
    capacity = congestion.station_capacity_job(spark, sf001).toPandas()
    assert enriched.station_id.is_unique
    assert set(enriched.station_id) == set(state.station_id) | set(capacity.station_id)
    live_rows = enriched[enriched.source == "live"].set_index("station_id").sort_index()
    st = state.set_index("station_id").sort_index()
    assert (live_rows[st.columns].astype(str) == st.astype(str)).all().all()
    pred = congestion.predict_congestion_job(spark, sf001, hours_ahead=0).toPandas().set_index("station_id")
    fallback = enriched[enriched.source == "profile"].set_index("station_id")
    assert (fallback.occupancy_pct == pred.loc[fallback.index, "congestion_pct"]).all()
    with_outlook = enriched.dropna(subset=["outlook"])
    assert all(len(o) == 6 for o in with_outlook.outlook)


def test_classify_congestion_features(spark, sf001):
    got = forecasting.classify_congestion_job(spark, sf001).toPandas().set_index("station_id")
    s = spark.read.parquet(os.path.join(sf001, "charge_sessions.parquet")).toPandas()
    u = s.dropna(subset=["station_id", "connection_time", "disconnect_time", "kwh_delivered"])
    u = u[u.kwh_delivered > 0]
    cap = congestion.station_capacity_job(spark, sf001).toPandas()
    assert set(got.index) == set(cap.station_id)
    assert set(got.predicted_level) <= {"Low", "Moderate", "Busy"}
    for st, g in u.groupby("station_id"):
        row = got.loc[st]
        assert row.avg_kwh == pytest.approx(g.kwh_delivered.mean())
        hours = g.connection_time.dt.floor("h")
        assert row.lag_1 == float((hours == hours.max()).sum()) == row.roll_6
        assert row.lag_24 == float((g.connection_time.dt.hour == 13).sum())


def test_seasonal_order_per_series(spark, sf001):
    orders = forecasting.select_seasonal_order_job(spark, sf001).toPandas()
    hourly = forecasting.hourly_demand_by_station_job(spark, sf001).toPandas()
    lengths = hourly.groupby("station_id").size()
    assert set(orders.series) == set(lengths[lengths >= 100].index) | {"__network__"}
    assert orders.series.is_unique
    assert ((orders.p <= 3) & (orders.q <= 3) & orders.seasonal_p.isin([0, 1]) & orders.seasonal_q.isin([0, 1])).all()
    assert np.isfinite(orders.aic).all()
    assert (orders.n_candidates == 64).all()


