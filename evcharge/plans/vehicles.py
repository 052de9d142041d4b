"""Vehicle catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evcharge.operators import vehicles
from evcharge.plans.common import tables


def latest_vehicle_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base catalogue keyed by stripped brand and model, the later file row winning."""
    (base,) = tables(spark, tables_dir, "vehicle_models")
    return vehicles.latest_vehicle_rows(base)


def merge_vehicle_catalogues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base catalogue merged with the regional overlay."""
    base, overlay = tables(spark, tables_dir, "vehicle_models", "vehicle_overlay")
    return vehicles.merge_vehicle_catalogues(vehicles.latest_vehicle_rows(base), overlay)


def vehicles_by_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged catalogue nested under each brand."""
    return vehicles.vehicles_by_brand(merge_vehicle_catalogues_job(spark, tables_dir))
