"""Station directory: typing and one-time load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from evcharge.functions.scoring import parse_power_kw
from evcharge.functions.text import blank_to_null, strip_ws
from evcharge.sources.tables import table_exists_with_rows


def usable_coordinates(lat: str = "latitude", lng: str = "longitude", drop_zero: bool = True):
    """Both coordinates non-null and not NaN, and (by default) neither exactly 0."""
    cond = F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
    if drop_zero:
        cond = cond & (F.col(lat) != 0.0) & (F.col(lng) != 0.0)
    return cond


def type_stations(raw: DataFrame) -> DataFrame:
    """Directory rows with display defaults applied; one row per input row.

    Text is stripped; a blank name becomes 'Station-<id>'; missing city, state
    and operator become ''; a blank charger type is 'AC' and a blank connector
    'CCS (DC Fast)'; power is parsed from text (22 kW when unreadable); a null
    active flag is true; a blank session-station link is null.
    """
    def txt(c):
        return blank_to_null(F.col(c))

    return raw.select(
        F.col("id").cast("long").alias("id"),
        F.coalesce(txt("station_name"), F.concat(F.lit("Station-"), F.col("id").cast("string"))).alias("station_name"),
        F.coalesce(strip_ws(F.col("city")), F.lit("")).alias("city"),
        F.coalesce(strip_ws(F.col("state")), F.lit("")).alias("state"),
        F.coalesce(strip_ws(F.col("operator")), F.lit("")).alias("operator"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.coalesce(txt("charger_type"), F.lit("AC")).alias("charger_type"),
        F.coalesce(txt("connector_type"), F.lit("CCS (DC Fast)")).alias("connector_type"),
        parse_power_kw(F.col("power_text")).alias("power_kw"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        txt("station_id").alias("station_id"),
    )


def loaded_stations(raw: DataFrame) -> DataFrame:
    """Stations the directory load keeps: usable, non-zero coordinates, typed."""
    return type_stations(raw.filter(usable_coordinates()))


def ingest_stations(raw: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Load the directory once into ``target`` and report loaded and skipped counts.

    Counts come from one pass over the source through an ``Observation``.
    Against a target that already has rows nothing is written.
    """
    spark = raw.sparkSession
    if table_exists_with_rows(spark, target):
        return type_stations(raw).limit(0), {"loaded": 0, "skipped": 0, "written": False}
    keep = usable_coordinates()
    obs = Observation("station_load")
    observed = raw.observe(
        obs,
        F.count_if(keep).alias("loaded"),
        F.count_if(~F.coalesce(keep, F.lit(False))).alias("skipped"),
    )
    type_stations(observed.filter(keep)).write.mode("overwrite").parquet(target)
    counts = obs.get
    written = spark.read.parquet(target)
    return written, {"loaded": int(counts["loaded"]), "skipped": int(counts["skipped"]), "written": True}
