"""Congestion jobs: profiles, capacity, predictions, outlooks, labels and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evcharge.operators import cleaning, congestion, demand, occupancy
from evcharge.plans.common import AS_OF, as_of_col, tables


def session_hour_slots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable session expanded to the UTC clock hours it touches."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return occupancy.session_hour_slots(sessions)


def weekly_occupancy_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sessions occupying each station in each hour of the week."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return occupancy.weekly_occupancy_profile(sessions)


def station_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated chargers per station from sessions per day of data."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return occupancy.station_capacity(sessions)


def _profile_and_capacity(spark, tables_dir):
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return sessions, occupancy.weekly_occupancy_profile(sessions), occupancy.station_capacity(sessions)


def predict_congestion_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, hours_ahead: int = 1) -> DataFrame:
    """Next-hour occupancy, free chargers, level, wait and six-hour outlook for every station."""
    _, profile, capacity = _profile_and_capacity(spark, tables_dir)
    return congestion.predict_congestion(capacity, profile, as_of_col(as_of, hours_ahead))


def expected_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected occupying sessions for each app request's station and hour of week."""
    sessions, requests = tables(spark, tables_dir, "charge_sessions", "app_requests")
    profile = occupancy.weekly_occupancy_profile(sessions)
    return occupancy.request_expected_sessions(requests, profile)


def congestion_outlook_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Six-hour outlook per station from the current hour, as whole percentages of capacity."""
    _, profile, capacity = _profile_and_capacity(spark, tables_dir)
    return congestion.station_outlook(capacity, profile, as_of_col(as_of)).select(
        "station_id", "offset", "slot_time", "value", "pct")


def network_outlook_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Capacity-weighted network outlook for the next six hours with clock labels."""
    _, profile, capacity = _profile_and_capacity(spark, tables_dir)
    rows = congestion.station_outlook(capacity, profile, as_of_col(as_of))
    return congestion.network_outlook(rows, as_of_col(as_of))


def arrival_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of an arrival within a ten-second tick per station and hour of week."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    profile = occupancy.weekly_occupancy_profile(sessions)
    stations = demand.station_usage_vectors(sessions).select("station_id")
    return congestion.arrival_probability(stations, profile)


def station_hourly_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and connection hour: count and mean energy, stay and idle time."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return demand.station_hourly_stats(sessions)


def congestion_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-hours labelled Low/Moderate/Busy by exact arrival-count terciles."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return congestion.congestion_labels(demand.station_hourly_stats(sessions))


def approx_congestion_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-hour labels from approximate terciles, for tables too large for exact ones."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return congestion.congestion_labels(demand.station_hourly_stats(sessions), approximate=True)


def congestion_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of the congestion classifier: calendar, means, row lags and label."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    hourly = demand.station_hourly_stats(sessions)
    return congestion.congestion_features(hourly, congestion.congestion_labels(hourly))


def station_snapshot_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Occupancy of every station at an instant: active, free, percentage, level and wait."""
    sessions, _, capacity = _profile_and_capacity(spark, tables_dir)
    return occupancy.station_snapshot(sessions, capacity, as_of_col(as_of))


def occupancy_at_instants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions plugged in at every station at each app request's instant."""
    sessions, requests = tables(spark, tables_dir, "charge_sessions", "app_requests")
    return occupancy.occupancy_at_instants(sessions, requests)


def wait_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted wait until the first plugged-in vehicle leaves, per app request."""
    sessions, requests = tables(spark, tables_dir, "charge_sessions", "app_requests")
    return occupancy.wait_times(sessions, requests)


def station_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station id seen in sessions with both times."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return sessions.filter(
        F.col("connection_time").isNotNull() & F.col("disconnect_time").isNotNull() & F.col("station_id").isNotNull()
    ).select("station_id").distinct()


def clean_sessions_congestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions fit for congestion modelling."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return cleaning.clean_sessions_congestion(sessions)


def capacity_from_concurrency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargers per station from the most sessions plugged in at once."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return occupancy.capacity_from_concurrency(sessions)


def station_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a station was probably out of order, as its usual traffic stayed away."""
    (sessions,) = tables(spark, tables_dir, "charge_sessions")
    return occupancy.station_outages(sessions)
