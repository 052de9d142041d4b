"""Trip planning: place resolution, routes, corridor search, reachability and stop ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evcharge.functions.geo import haversine_km
from evcharge.functions.rounding import round_half_even
from evcharge.functions.text import is_decimal_text, strip_ws
from evcharge.operators.spatial import (
    route_points,
    segment_structs,
    stations_in_boxes,
    stations_near_segments,
)


def _coordinate_text(text: F.Column) -> F.Column:
    """(lat, lng) from text of exactly two comma-separated decimal numbers, else null."""
    parts = F.split(text, ",", -1)
    a, b = strip_ws(parts[0]), strip_ws(parts[1])
    ok = (F.size(parts) == 2) & is_decimal_text(a) & is_decimal_text(b)
    return F.when(ok, F.struct(a.cast("double").alias("lat"), b.cast("double").alias("lng")))


def _match_places(ends: DataFrame, places: DataFrame) -> DataFrame:
    """The lowest-priority place named in each text, as an equi-join on every substring of each name length."""
    p = places.select("priority", F.lower("name").alias("lname"), "lat", "lng")
    lengths = p.select(F.sort_array(F.collect_set(F.length("lname")))).scalar()
    subs = ends.select("trip_id", "end", "ltext", F.explode(lengths).alias("len")).select(
        "trip_id", "end", "len", "ltext",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("ltext") - F.col("len") + 1, F.lit(0)))).alias("pos"),
    ).filter(F.col("pos") >= 1).select(
        "trip_id", "end", F.expr("substring(ltext, pos, len)").alias("lname"))
    # Priorities are unique, so per-field min_by picks lat and lng of one place;
    # fixed-width buffers keep this a hash aggregation.
    return subs.join(p, "lname").groupBy("trip_id", "end").agg(
        F.min_by("lat", F.col("priority")).alias("place_lat"), F.min_by("lng", F.col("priority")).alias("place_lng"))


def resolve_places(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates for each trip's source and destination text.

    Text of two comma-separated decimals is (lat, lng) with no range check;
    otherwise the lowest-priority place whose lower-cased name occurs in the
    lower-cased text; otherwise null. status is 'ok' when both ends resolve.
    """
    ends = trips.select("trip_id", F.explode(F.array(
        F.struct(F.lit("source").alias("end"), F.col("source").alias("text")),
        F.struct(F.lit("destination").alias("end"), F.col("destination").alias("text")))).alias("e")).select(
        "trip_id", "e.end", "e.text", F.lower(F.col("e.text")).alias("ltext"), _coordinate_text(F.col("e.text")).alias("coord"))
    search = ends.filter(F.col("coord").isNull() & F.col("ltext").isNotNull())
    resolved = ends.join(_match_places(search, places), ["trip_id", "end"], "left").select(
        "trip_id", "end", F.coalesce(F.col("coord.lat"), F.col("place_lat")).alias("lat"),
        F.coalesce(F.col("coord.lng"), F.col("place_lng")).alias("lng"))
    src, dst = F.col("end") == "source", F.col("end") == "destination"
    wide = resolved.groupBy("trip_id").agg(
        F.max(F.when(src, F.col("lat"))).alias("source_lat"), F.max(F.when(src, F.col("lng"))).alias("source_lng"),
        F.max(F.when(dst, F.col("lat"))).alias("dest_lat"), F.max(F.when(dst, F.col("lng"))).alias("dest_lng"))
    out = trips.select("trip_id").join(wide, "trip_id", "left")
    ok = F.col("source_lat").isNotNull() & F.col("dest_lat").isNotNull()
    return out.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("unresolved")))


def first_trip_routes(routes: DataFrame) -> DataFrame:
    """The lowest-id routing answer per trip.

    The lowest id is found with a hash aggregation on ids alone and joined
    back, so geometry text never travels through an aggregation buffer.
    """
    r = routes.filter(F.col("trip_id").isNotNull())
    first = r.groupBy("trip_id").agg(F.min("route_id").alias("route_id"))
    return r.select("trip_id", "route_id", "duration_s", "geometry").join(first, ["trip_id", "route_id"])


def attach_routes(resolved: DataFrame, routes: DataFrame, straight_minutes_per_km: float = 2.5) -> DataFrame:
    """Road route and drive time per resolved trip, or a straight line and an estimate."""
    ok = resolved.filter(F.col("status") == "ok")
    j = ok.join(first_trip_routes(routes), "trip_id", "left")
    has = F.col("route_id").isNotNull()
    km = haversine_km(F.col("source_lat"), F.col("source_lng"), F.col("dest_lat"), F.col("dest_lng"))
    return j.select(
        "trip_id",
        F.when(has, F.lit("road")).otherwise(F.lit("straight_line")).alias("route_source"),
        "route_id",
        F.when(has, F.size(route_points(j))).otherwise(F.lit(2)).cast("int").alias("n_points"),
        F.when(has, round_half_even(F.col("duration_s") / 60.0, 1))
        .otherwise(round_half_even(F.lit(straight_minutes_per_km) * km, 2)).alias("drive_minutes"),
    )


def trip_boxes(resolved: DataFrame, pad: float = 0.5) -> DataFrame:
    ok = resolved.filter(F.col("status") == "ok")
    return ok.select(
        "trip_id",
        (F.least("source_lat", "dest_lat") - pad).alias("lat_min"), (F.greatest("source_lat", "dest_lat") + pad).alias("lat_max"),
        (F.least("source_lng", "dest_lng") - pad).alias("lng_min"), (F.greatest("source_lng", "dest_lng") + pad).alias("lng_max"),
    )


def trip_box_candidates(resolved: DataFrame, active_stations: DataFrame, pad: float = 0.5) -> DataFrame:
    """Active stations inside each resolved trip's endpoint box padded by ``pad`` degrees."""
    st = active_stations.select("id", "latitude", "longitude")
    return stations_in_boxes(trip_boxes(resolved, pad), st).select("trip_id", "id")


def trip_route_segments(resolved: DataFrame, routes: DataFrame) -> DataFrame:
    """Segments of each resolved trip's route, or of the straight line when it has none."""
    ok = resolved.filter(F.col("status") == "ok")
    j = ok.join(first_trip_routes(routes), "trip_id", "left")
    straight = F.array(F.array("source_lat", "source_lng"), F.array("dest_lat", "dest_lng"))
    j = j.select("trip_id", F.when(F.col("route_id").isNotNull(), route_points(j)).otherwise(straight).alias("points"))
    return j.select("trip_id", F.explode(segment_structs(F.col("points"))).alias("s")).select(
        "trip_id", "s.seq", "s.lat1", "s.lng1", "s.lat2", "s.lng2")


def stations_along_routes(resolved: DataFrame, routes: DataFrame, active_stations: DataFrame,
                          max_deg: float = 0.05, pad: float = 0.5) -> DataFrame:
    """Stations within ``max_deg`` planar degrees of the trip's route and inside its padded box, with km from the start."""
    near = stations_near_segments(trip_route_segments(resolved, routes), active_stations, "trip_id", max_deg)
    ends = resolved.filter(F.col("status") == "ok").select("trip_id", "source_lat", "source_lng")
    st = active_stations.select("id", "latitude", "longitude")
    in_box = F.col("latitude").between(F.col("lat_min"), F.col("lat_max")) & F.col("longitude").between(F.col("lng_min"), F.col("lng_max"))
    return near.join(trip_boxes(resolved, pad), "trip_id").join(ends, "trip_id").join(st, "id").filter(in_box).select(
        "trip_id", "id",
        haversine_km(F.col("source_lat"), F.col("source_lng"), F.col("latitude"), F.col("longitude"))
        .alias("dist_to_start_km"))


def nearest_stops(along: DataFrame, k: int = 20) -> DataFrame:
    """The k stations per trip nearest its start, ties by station id."""
    w = Window.partitionBy("trip_id").orderBy("dist_to_start_km", "id")
    return along.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def trip_reachability(stops: DataFrame, trips: DataFrame, ranges: DataFrame, default_battery: float = 80.0) -> DataFrame:
    """Distance to each stop and whether the current charge reaches it (straight-line km)."""
    battery = F.least(F.greatest(F.coalesce(F.col("battery_pct"), F.lit(default_battery)), F.lit(0.0)), F.lit(100.0))
    rng = F.greatest(F.col("range_km"), F.lit(1.0))
    reach = trips.select("trip_id", "battery_pct").join(ranges.select("trip_id", "range_km"), "trip_id").select(
        "trip_id", round_half_even(battery / 100.0 * rng, 1).alias("reachable_km"))
    return stops.join(reach, "trip_id").select(
        "trip_id", "id", round_half_even(F.col("dist_to_start_km"), 1).alias("km_to_station"), "reachable_km",
        (F.col("dist_to_start_km") <= F.col("reachable_km")).alias("reachable"), "dist_to_start_km")


def trip_reach_summary(reach: DataFrame) -> DataFrame:
    """Reachable and out-of-range stop counts and coverage of the farthest stop, per trip."""
    agg = reach.groupBy("trip_id").agg(
        F.count_if(F.col("reachable")).alias("reachable_count"),
        F.count_if(~F.col("reachable")).alias("out_of_range_count"),
        F.max("reachable_km").alias("reachable_km"),
        F.greatest(F.lit(1.0), F.max("km_to_station")).alias("farthest_km"))
    return agg.withColumn("coverage_pct", F.least(F.lit(100.0), F.col("reachable_km") / F.col("farthest_km") * 100.0))


UNMATCHED_CONGESTION = {"capacity": 2, "occupied": 1, "available": 1, "congestion_pct": 50, "level": "Moderate",
                        "wait_minutes": 0}


def rank_trip_stops(stops: DataFrame, trips: DataFrame, stations: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank each trip's stops by (wait, distance) or by distance, with next-hour congestion.

    Congestion joins on the station's linked session station; unlinked stops
    take fixed middling values. The optimisation score is reported only.
    """
    link = stations.select("id", strip_ws(F.col("station_id")).alias("station_id"))
    pred = predictions.select("station_id", "congestion_pct", "wait_minutes", "level")
    j = stops.join(link, "id", "left").join(pred, "station_id", "left").join(
        trips.select("trip_id", "optimize_for_wait"), "trip_id")
    matched = F.col("level").isNotNull()
    pct = F.when(matched, F.col("congestion_pct")).otherwise(F.lit(UNMATCHED_CONGESTION["congestion_pct"]))
    wait = F.when(matched, F.col("wait_minutes")).otherwise(F.lit(UNMATCHED_CONGESTION["wait_minutes"]))
    level = F.when(matched, F.col("level")).otherwise(F.lit(UNMATCHED_CONGESTION["level"]))
    mode = F.when(F.coalesce(F.col("optimize_for_wait"), F.lit(False)), F.lit("wait_time")).otherwise(F.lit("distance"))
    scored = j.select(
        "trip_id", "id", "dist_to_start_km", pct.cast("int").alias("congestion_pct"),
        wait.cast("int").alias("wait_minutes"), level.alias("level"), mode.alias("sort_mode"),
    ).withColumn("optimization_score", round_half_even(
        F.lit(100.0) - 0.5 * F.least(F.col("dist_to_start_km"), F.lit(100.0))
        - 0.5 * F.least(F.col("wait_minutes"), F.lit(60)), 1))
    first_key = F.when(F.col("sort_mode") == "wait_time", F.col("wait_minutes")).otherwise(F.lit(0))
    w = Window.partitionBy("trip_id").orderBy(first_key, F.col("dist_to_start_km"), F.col("id"))
    return scored.withColumn("rank", F.row_number().over(w)).select(
        "trip_id", "rank", "id", "congestion_pct", "wait_minutes", "level", "optimization_score", "sort_mode",
        "dist_to_start_km")
