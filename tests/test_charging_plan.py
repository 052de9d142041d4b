"""Charging plans equal an exhaustive search on small made-up trips."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from evcharge.operators.charging_plan import distances_km, fewest_charging_stops, fewest_stops
from evcharge.plans import trips


def exhaustive(source, goal, stations, first_km, range_km):
    """(number of stops, km) of the best plan over all orders of all subsets."""
    places = np.vstack([source, goal, stations])
    km = distances_km(places, places)
    for n in range(len(stations) + 1):
        totals = []
        for stops in itertools.permutations(range(2, len(places)), n):
            legs = [km[a, b] for a, b in itertools.pairwise([0, *stops, 1])]
            if legs[0] <= first_km and all(leg <= range_km for leg in legs[1:]):
                totals.append(sum(legs))
        if totals:
            return n, min(totals)
    return None


def test_plans_equal_exhaustive_search():
    rng = np.random.default_rng(8)
    seen = set()
    for _ in range(250):
        source, goal = np.array([20.0, 77.0]), np.array([20.0, 77.0 + rng.uniform(0, 4)])
        stations = np.column_stack((rng.uniform(19.9, 20.1, 6), rng.uniform(77, goal[1] + 0.01, 6)))[:rng.integers(0, 7)]
        first_km, range_km = rng.uniform(0, 200), rng.uniform(40, 200)
        found, best = fewest_stops(source, goal, stations, first_km, range_km), exhaustive(source, goal, stations, first_km, range_km)
        seen.add(best and best[0])
        if best is None:
            assert found is None
            continue
        stops, km = found
        assert (len(stops), km) == (best[0], pytest.approx(best[1]))
        way = np.vstack([source, stations[stops], goal])
        assert km == pytest.approx(sum(distances_km(way[i:i + 1], way[i + 1:i + 2])[0, 0] for i in range(len(way) - 1)))
    assert {None, 0, 1, 2, 3} <= seen


def test_statuses(spark):
    resolved = spark.createDataFrame([(1, 20.0, 77.0, 20.0, 79.0, "ok"), (2, None, None, 20.0, 77.0, "unresolved"), (3, 20.0, 77.0, 20.0, 77.5, "ok"),
                                      (4, 20.0, 77.0, 20.0, 79.0, "ok")],
                                     "trip_id long, source_lat double, source_lng double, dest_lat double, dest_lng double, status string")
    stations = spark.createDataFrame([(7, 20.0, 78.0), (9, 20.0, 78.1), (8, 20.3, 78.0)], "id long, latitude double, longitude double")
    along = spark.createDataFrame([(1, 7), (1, 8), (1, 9), (3, 7)], "trip_id long, id long")
    asked = spark.createDataFrame([(1, 100.0), (2, 50.0), (3, None), (4, 250.0)], "trip_id long, battery_pct double")
    ranges = spark.createDataFrame([(i, 120) for i in (1, 2, 3, 4)], "trip_id long, range_km int")
    found = {r["trip_id"]: (r["status"], r["n_stops"], r["stops"]) for r in fewest_charging_stops(resolved, along, stations, asked, ranges).collect()}
    assert found[2] == ("unresolved", None, None) and found[3] == ("direct", 0, []) and found[4] == ("out_of_reach", None, None)
    assert found[1][:2] == ("stops", 1) and found[1][2][0] in (7, 9)  # both lie on the straight way


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_trip_has_one_plan(spark, folder):
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), folder)
    plans = trips.fewest_charging_stops_job(spark, tables_dir).toPandas()
    asked = spark.read.parquet(f"{tables_dir}/trip_requests.parquet").toPandas()
    assert sorted(plans["trip_id"]) == sorted(asked["trip_id"])
    none = plans["status"].isin(["unresolved", "out_of_reach"])
    assert plans[none][["n_stops", "total_km", "stops"]].isna().all(axis=None)
    assert (plans[~none]["stops"].map(len) == plans[~none]["n_stops"]).all()
