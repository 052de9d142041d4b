"""Charging stops that bring each trip's vehicle to its destination: a graph search per trip."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evcharge.functions.geo import EARTH_RADIUS_KM
from evcharge.session import ship_package

PLAN_SCHEMA = "trip_id long, status string, n_stops int, total_km double, stops array<long>"
LEGS_AT_ONCE = 1 << 20


def distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Haversine km from every (lat, lng) row of ``a`` to every row of ``b``, radius 6371."""
    (lat1, lng1), (lat2, lng2) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
    h = np.clip(h, 0, 1)
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def fewest_stops(source: np.ndarray, goal: np.ndarray, stations: np.ndarray, first_km: float, range_km: float) -> tuple[list[int], float] | None:
    """(stations to stop at in order, total km) of the shortest plan among those with the fewest stops, or None.

    Stations are reached layer by layer. A plan with the fewest stops meets each
    of its stations in the layer that first reaches it, so every station is
    settled once, with its shortest way there.
    """
    direct = float(distances_km(source[None], goal[None])[0, 0])
    if direct <= first_km:
        return [], direct
    to_goal = distances_km(stations, goal[None])[:, 0]
    km = distances_km(source[None], stations)[0]
    before = np.full(len(stations), -1)
    layer = np.flatnonzero(km <= first_km)
    ahead = np.flatnonzero(km > first_km)
    while len(layer):
        ends = layer[to_goal[layer] <= range_km]
        if len(ends):
            last = ends[np.argmin(km[ends] + to_goal[ends])]
            total, stops = float(km[last] + to_goal[last]), []
            while last >= 0:
                stops.append(int(last))
                last = before[last]
            return stops[::-1], total
        best, via = np.full(len(ahead), np.inf), np.full(len(ahead), -1)
        step = max(1, LEGS_AT_ONCE // max(1, len(ahead)))
        for some in (layer[i:i + step] for i in range(0, len(layer), step)):
            legs = distances_km(stations[some], stations[ahead])
            way = np.where(legs <= range_km, km[some][:, None] + legs, np.inf)
            nearest = np.argmin(way, axis=0)
            shorter = way[nearest, np.arange(len(ahead))] < best
            best = np.where(shorter, way[nearest, np.arange(len(ahead))], best)
            via = np.where(shorter, some[nearest], via)
        reached = np.isfinite(best)
        layer = ahead[reached]
        km[layer], before[layer] = best[reached], via[reached]
        ahead = ahead[~reached]
    return None


def fewest_charging_stops(resolved: DataFrame, along: DataFrame, stations: DataFrame, trips: DataFrame,
                          ranges: DataFrame, default_battery: float = 80.0) -> DataFrame:
    """One plan per trip: the fewest charging stops, and the shortest way among those.

    The first leg may use the present charge, every later one a full battery;
    legs are straight-line km. Possible stops are the stations ``along`` the
    trip's route, a number bounded by the directory, not by the trips. status is
    'direct' without a stop, 'stops', 'out_of_reach' when no plan exists, or
    'unresolved' when an end of the trip is unknown.
    """
    places = along.join(stations.select("id", "latitude", "longitude"), "id").groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "latitude", "longitude"))).alias("s")).select(
        "trip_id", F.col("s.id").alias("ids"), F.col("s.latitude").alias("lats"), F.col("s.longitude").alias("lngs"))
    battery = F.least(F.greatest(F.coalesce(F.col("battery_pct"), F.lit(default_battery)), F.lit(0.0)), F.lit(100.0))
    full = F.greatest(F.col("range_km"), F.lit(1.0))
    charge = trips.select("trip_id", "battery_pct").join(ranges.select("trip_id", "range_km"), "trip_id", "left").select(
        "trip_id", (battery / 100.0 * full).alias("first_km"), full.alias("full_km"))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch.itertuples(index=False):
                if t.status != "ok":
                    rows.append((t.trip_id, "unresolved", None, None, None))
                    continue
                stops = np.empty((0, 2)) if t.ids is None else np.column_stack((t.lats, t.lngs))
                found = fewest_stops(np.array([t.source_lat, t.source_lng]), np.array([t.dest_lat, t.dest_lng]), stops, t.first_km, t.full_km)
                if found is None:
                    rows.append((t.trip_id, "out_of_reach", None, None, None))
                else:
                    rows.append((t.trip_id, "stops" if found[0] else "direct", len(found[0]), found[1], [int(t.ids[i]) for i in found[0]]))
            yield pd.DataFrame(rows, columns=["trip_id", "status", "n_stops", "total_km", "stops"]).astype({"n_stops": "Int32"})

    ship_package(resolved.sparkSession)
    return resolved.join(charge, "trip_id", "left").join(places, "trip_id", "left").mapInPandas(plan, PLAN_SCHEMA)
