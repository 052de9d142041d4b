"""Trip jobs: place resolution, routes, corridors, reachability, ranking and full plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evcharge.operators import congestion, occupancy, spatial, trips, vehicles
from evcharge.operators.charging_plan import fewest_charging_stops
from evcharge.plans.common import AS_OF, as_of_col, tables
from evcharge.session import reuse
from evcharge.sources.stations import loaded_stations


def resolve_trip_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every trip's source and destination, from coordinate text or the place list."""
    t, places = tables(spark, tables_dir, "trip_requests", "place_names")
    return trips.resolve_places(t, places)


def _resolved(spark, tables_dir, stored=False):
    """Trips and their resolved ends; ``stored`` resolves them once for jobs that read the ends several times."""
    t, places = tables(spark, tables_dir, "trip_requests", "place_names")
    resolved = trips.resolve_places(t, places)
    return t, reuse(resolved) if stored else resolved


def _active(spark, tables_dir):
    (raw,) = tables(spark, tables_dir, "charge_stations")
    return raw, loaded_stations(raw).filter(F.col("is_active"))


def attach_trip_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road route and drive time of every resolved trip, or a straight-line estimate."""
    _, resolved = _resolved(spark, tables_dir)
    (routes,) = tables(spark, tables_dir, "road_routes")
    return trips.attach_routes(resolved, routes)


def route_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive point pairs of every routing answer in latitude-longitude order."""
    (routes,) = tables(spark, tables_dir, "road_routes")
    return spatial.route_segments(routes)


def route_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length in km and a rough drive time of every routed polyline."""
    (routes,) = tables(spark, tables_dir, "road_routes")
    return spatial.route_lengths(routes)


def trip_box_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active stations in each resolved trip's padded endpoint box."""
    _, resolved = _resolved(spark, tables_dir)
    _, active = _active(spark, tables_dir)
    return trips.trip_box_candidates(resolved, active)


def _along(spark, tables_dir):
    t, resolved = _resolved(spark, tables_dir, stored=True)
    raw, active = _active(spark, tables_dir)
    (routes,) = tables(spark, tables_dir, "road_routes")
    return t, raw, routes, trips.stations_along_routes(resolved, routes, active)


def stations_along_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box stations within 0.05 degrees of each trip's route, with km from the start."""
    return _along(spark, tables_dir)[3]


def _catalogue(spark, tables_dir):
    base, overlay = tables(spark, tables_dir, "vehicle_models", "vehicle_overlay")
    return vehicles.merge_vehicle_catalogues(vehicles.latest_vehicle_rows(base), overlay)


def trip_vehicle_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-charge range of each trip's vehicle from the merged catalogue, request or default."""
    (t,) = tables(spark, tables_dir, "trip_requests")
    return vehicles.trip_vehicle_range(t, _catalogue(spark, tables_dir))


def _reach(spark, tables_dir):
    t, raw, routes, along = _along(spark, tables_dir)
    ranges = vehicles.trip_vehicle_range(t, _catalogue(spark, tables_dir))
    return t, raw, trips.trip_reachability(trips.nearest_stops(along), t, ranges)


def trip_reachability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 route stations nearest each trip's start and whether the battery reaches them."""
    return _reach(spark, tables_dir)[2].drop("dist_to_start_km")


def trip_reach_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable stop counts and coverage of the farthest stop per trip."""
    return trips.trip_reach_summary(_reach(spark, tables_dir)[2])


def _predictions(spark, tables_dir, as_of, hours_ahead=1):
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    profile = occupancy.weekly_occupancy_profile(sessions)
    capacity = occupancy.station_capacity(sessions)
    return congestion.predict_congestion(capacity, profile, as_of_col(as_of, hours_ahead))


def rank_trip_stops_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each trip's 20 stops ordered by predicted wait or distance, with next-hour congestion."""
    t, raw, reach = _reach(spark, tables_dir)
    stops = reach.select("trip_id", "id", "dist_to_start_km")
    return trips.rank_trip_stops(stops, t, raw, _predictions(spark, tables_dir, as_of)).drop("dist_to_start_km")


def plan_trips_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Charging-stop plans for every trip, with a status per trip.

    One row per ranked stop of a planned trip: rank, station, distance from
    the start, reachability, next-hour congestion and score, plus the trip's
    route source and drive time. A trip whose places do not resolve is one row
    with status 'unresolved'; a resolved trip without stations along its route
    is one row with status 'no_stations'.
    """
    t, resolved = _resolved(spark, tables_dir, stored=True)
    raw, active = _active(spark, tables_dir)
    (routes,) = tables(spark, tables_dir, "road_routes")
    along = trips.stations_along_routes(resolved, routes, active)
    ranges = vehicles.trip_vehicle_range(t, _catalogue(spark, tables_dir))
    reach = trips.trip_reachability(trips.nearest_stops(along), t, ranges)
    ranked = trips.rank_trip_stops(reach.select("trip_id", "id", "dist_to_start_km"), t, raw,
                                   _predictions(spark, tables_dir, as_of))
    stops = ranked.join(reach.select("trip_id", "id", "km_to_station", "reachable_km", "reachable"), ["trip_id", "id"])
    route = trips.attach_routes(resolved, routes).select("trip_id", "route_source", "drive_minutes")
    names = active.select("id", "station_name", "latitude", "longitude")
    planned = resolved.select("trip_id", "status").join(route, "trip_id", "left").join(
        stops.join(names, "id"), "trip_id", "left")
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("id").isNull(), F.lit("no_stations")).otherwise(F.lit("ok")))
    return planned.select(
        "trip_id", status.alias("status"), "route_source", "drive_minutes", "rank", "id", "station_name",
        "latitude", "longitude", "km_to_station", "reachable_km", "reachable", "congestion_pct", "wait_minutes",
        "level", "optimization_score", "sort_mode")


def fewest_charging_stops_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest charging stops that bring each trip's vehicle to its destination, by the shortest way."""
    t, resolved = _resolved(spark, tables_dir, stored=True)
    _, active = _active(spark, tables_dir)
    (routes,) = tables(spark, tables_dir, "road_routes")
    along = trips.stations_along_routes(resolved, routes, active)
    ranges = vehicles.trip_vehicle_range(t, _catalogue(spark, tables_dir))
    return fewest_charging_stops(resolved, along, active, t, ranges)
