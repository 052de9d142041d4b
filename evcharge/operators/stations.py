"""Directory stations: map listing, stand-in availability and attached live state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evcharge.functions.rounding import round_half_even
from evcharge.functions.scoring import placeholder_counts
from evcharge.functions.text import blank_to_null


def display_name(stripped: bool) -> F.Column:
    """The station name, or 'Station-<id>' when missing; stripped first if asked."""
    name = blank_to_null(F.col("station_name")) if stripped else F.col("station_name")
    empty = name.isNull() | (name == "")
    return F.when(empty, F.concat(F.lit("Station-"), F.col("id").cast("string"))).otherwise(name)


def placeholder_availability(stations: DataFrame) -> DataFrame:
    """Deterministic stand-in charger counts from the MD5 of the stored name (mock values)."""
    named = stations.select("id", display_name(stripped=False).alias("name"))
    c = placeholder_counts(F.col("name"))
    return named.select(
        "id", "name", c["total"].alias("total"), c["active"].alias("active"),
        (c["total"] - c["active"]).cast("int").alias("available"), F.lit(True).alias("is_placeholder"),
    )


def map_stations(loaded: DataFrame) -> DataFrame:
    """Active loaded stations for the map, with display defaults and status 'Available'."""
    return loaded.filter(F.col("is_active")).select(
        "id", F.col("station_name").alias("name"), "latitude", "longitude", "city", "operator",
        F.lit("").alias("power"), F.lit("Available").alias("status"),
    )


def stations_with_live_state(stations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Measured occupancy for directory stations linked to a session station, stand-ins otherwise.

    Linked: total = max(own, measured total), active = pct / 100 * total
    (half-to-even). Unlinked: own stand-in counts and their rounded percentage.
    """
    own = placeholder_counts(display_name(stripped=True))
    base = stations.select("id", own.alias("own"), blank_to_null(F.col("station_id")).alias("link"))
    snap = snapshot.select(F.col("station_id").alias("link"), F.col("occupancy_pct").alias("snap_pct"),
                           F.col("total").alias("snap_total"))
    j = base.join(snap, "link", "left")
    live = F.col("snap_pct").isNotNull()
    total = F.when(live, F.greatest(F.col("own.total"), F.col("snap_total"))).otherwise(F.col("own.total"))
    active = F.when(live, round_half_even(F.col("snap_pct") / 100.0 * total, 0)).otherwise(F.col("own.active"))
    pct = F.when(live, F.col("snap_pct")).otherwise(round_half_even(F.col("own.active") / F.col("own.total") * 100.0, 0))
    return j.select(
        "id", total.cast("int").alias("total"), active.cast("int").alias("active"),
        F.greatest(total - active, F.lit(0)).cast("int").alias("available"),
        pct.cast("int").alias("occupancy_pct"), (~live).alias("is_placeholder"),
    )
