"""Station directory and search jobs: ingest, map, stand-ins, live state and rankings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from evcharge.operators import occupancy, ranking, stations as st_ops
from evcharge.plans.common import AS_OF, as_of_col, tables
from evcharge.session import new_work_path
from evcharge.sources.stations import ingest_stations, loaded_stations

log = logging.getLogger(__name__)


def ingest_stations_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the station directory once and return the loaded rows (read back from the table); logs the row counts."""
    (raw,) = tables(spark, tables_dir, "charge_stations")
    written, counts = ingest_stations(raw, target or new_work_path(spark, "stations_store"))
    log.info("%d stations loaded, %d skipped", counts["loaded"], counts["skipped"])
    return written


def map_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map listing of active stations with usable coordinates."""
    (raw,) = tables(spark, tables_dir, "charge_stations")
    return st_ops.map_stations(loaded_stations(raw))


def placeholder_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in charger counts from the station name hash, for stations without measurements."""
    (raw,) = tables(spark, tables_dir, "charge_stations")
    return st_ops.placeholder_availability(raw)


def _snapshot(spark, tables_dir, as_of):
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return occupancy.station_snapshot(sessions, occupancy.station_capacity(sessions), as_of_col(as_of))


def stations_with_live_state_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Measured occupancy for linked directory stations, stand-in values for the rest."""
    (raw,) = tables(spark, tables_dir, "charge_stations")
    return st_ops.stations_with_live_state(raw, _snapshot(spark, tables_dir, as_of))


def stations_within_radius_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (request, station) pair within the request's radius (10 km by default)."""
    requests, raw = tables(spark, tables_dir, "app_requests", "charge_stations")
    return ranking.candidate_pairs(requests, raw)


def nearby_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations within 10 km of each located request, nearest first, with stand-in availability."""
    requests, raw = tables(spark, tables_dir, "app_requests", "charge_stations")
    return ranking.nearby_stations(requests, raw)


def recommend_stations_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Top eight recommendations per app request within 50 km."""
    requests, raw = tables(spark, tables_dir, "app_requests", "charge_stations")
    live = st_ops.stations_with_live_state(raw, _snapshot(spark, tables_dir, as_of))
    return ranking.recommend_stations(requests, raw, live)


def rank_smart_routes_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Best eight of the 24 nearest stations per request by drive time and occupancy."""
    requests, raw, routes = tables(spark, tables_dir, "app_requests", "charge_stations", "road_routes")
    return ranking.rank_smart_routes(requests, raw, routes, _snapshot(spark, tables_dir, as_of))


def delay_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations near each request ranked by travel plus predicted wait."""
    requests, raw = tables(spark, tables_dir, "app_requests", "charge_stations")
    return ranking.delay_ranking(requests, raw)

