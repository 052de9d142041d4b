"""Per-request station rankings: nearby lists, recommendations, drive-time routes and delays.

Candidate pairs come from the grid-cell radius join; every ranking is a
``row_number`` window partitioned by request, so a top-k filter lets Spark
keep only k rows per request while sorting (window group limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evcharge.functions.rounding import round_half_even
from evcharge.functions.scoring import congestion_level, parse_power_kw, queue_wait
from evcharge.functions.text import blank_to_null
from evcharge.session import reuse
from evcharge.operators.spatial import best_within, stations_within, valid_point
from evcharge.operators.stations import placeholder_availability


def located_requests(requests: DataFrame, radius_km: float | None = None, default_radius: float = 10.0) -> DataFrame:
    """Requests with a position and their search radius (fixed, or the request's with a default)."""
    radius = F.lit(float(radius_km)) if radius_km is not None else F.coalesce(F.col("radius_km"), F.lit(default_radius))
    return requests.filter(valid_point("lat", "lng")).select("request_id", "lat", "lng", radius.alias("radius"))


def candidate_pairs(requests: DataFrame, stations: DataFrame, radius_km: float | None = None) -> DataFrame:
    """(request, station) pairs within the radius, with the unrounded ``distance_km``."""
    s = stations.select("id", "latitude", "longitude")
    return stations_within(located_requests(requests, radius_km), s, radius_col="radius").select(
        "request_id", "id", "distance_km")


def nearby_stations(requests: DataFrame, stations: DataFrame, radius_km: float = 10.0,
                    wait_per_session: int = 15) -> DataFrame:
    """Every station within ``radius_km`` of each located request, nearest first, with stand-in counts."""
    pairs = candidate_pairs(requests, stations, radius_km)
    ph = placeholder_availability(stations)
    info = stations.select("id", F.when(blank_to_null(F.col("connector_type")).isNull(), F.lit("CCS (DC Fast)"))
                           .otherwise(F.col("connector_type")).alias("charger_type"))
    dist = round_half_even(F.col("distance_km"), 2)
    w = Window.partitionBy("request_id").orderBy("distance", "id")
    return pairs.join(ph, "id").join(info, "id").withColumn("distance", dist).select(
        "request_id", F.row_number().over(w).alias("rank"), "id", "name", "distance", "total", "active",
        "available",
        F.when(F.col("available") > 0, F.lit("Available")).otherwise(F.lit("Occupied")).alias("status"),
        "charger_type",
        queue_wait(F.col("active"), F.col("available"), wait_per_session).cast("int").alias("wait_minutes"),
    )


def recommend_stations(requests: DataFrame, stations: DataFrame, live: DataFrame, k: int = 8,
                       max_km: float = 50.0) -> DataFrame:
    """Top-k stations per app request by occupancy, free chargers, power and travel time.

    Located requests consider stations whose 2 dp distance is within
    ``max_km`` (searched at max_km + 0.005 because rounding comes first).
    Requests without a position score every station with travel 0; that list
    is the same for all of them, so it is ranked once with a distributed
    top-k and attached to each such request.
    """
    # The scored station table feeds both the located and the unlocated branch.
    st = reuse(stations.filter(valid_point("latitude", "longitude")).select(
        "id", "latitude", "longitude", parse_power_kw(F.col("power_text")).alias("power_kw")
    ).join(live.select("id", "occupancy_pct", "available", "active"), "id").withColumn(
        "worth", F.lit(100.0) - F.lit(0.4) * F.col("occupancy_pct") + F.lit(5.0) * F.col("available")
        + F.least(F.col("power_kw") / 10.0, F.lit(10.0))))

    def scored(df):
        return df.withColumn(
            "score", round_half_even(F.col("worth") - F.lit(0.5) * F.col("travel"), 1),
        ).withColumn(
            "wait_minutes", queue_wait(F.col("active"), F.col("available"), 10).cast("int")
        ).withColumn("level", congestion_level(F.col("occupancy_pct")))

    cols = ["request_id", "rank", "id", "distance", "travel", "power_kw", "occupancy_pct", "available",
            "wait_minutes", "level", "score"]
    # Cells about as wide as the search radius keep each request to a few cells.
    # Half a point per minute at 1.5 minutes per km; rounding distance, travel and score moves a score by under 0.08.
    pairs = best_within(located_requests(requests, max_km + 0.005), st, k, per_km=0.75, slack=0.08, radius_col="radius",
                        cell_deg=max(0.2, round(max_km / 111.0, 1)))
    near = scored(pairs.withColumn("distance", round_half_even(F.col("distance_km"), 2))
                  .filter(F.col("distance") <= max_km)
                  .withColumn("travel", round_half_even(F.col("distance") * 1.5, 1)))
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("id"))
    located = near.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(*cols)

    everywhere = scored(st.withColumn("distance", F.lit(None).cast("double")).withColumn("travel", F.lit(0.0)))
    top = (everywhere.orderBy(F.col("score").desc(), F.col("id")).limit(k)
           .select(F.sort_array(F.collect_list(F.struct(
               (-F.col("score")).alias("neg_score"), "id", "distance", "travel", "power_kw", "occupancy_pct",
               "available", "wait_minutes", "level", "score"))).alias("top"))
           .scalar())
    unlocated = requests.filter(~valid_point("lat", "lng")).select("request_id", F.posexplode(top).alias("pos", "s"))
    unlocated = unlocated.select("request_id", (F.col("pos") + 1).alias("rank"), "s.*").select(*cols)
    return located.unionByName(unlocated)


def rank_smart_routes(requests: DataFrame, stations: DataFrame, routes: DataFrame, snapshot: DataFrame,
                      k: int = 8, shortlist: int = 24, default_pct: int = 35) -> DataFrame:
    """Per request: the ``shortlist`` nearest stations in range, drive time attached, best k by score.

    Drive time is the routed duration (lowest route id per request and
    station) or 2.5 minutes per rounded km. Occupancy comes from the live
    snapshot of the linked session station, else a default percentage.
    """
    places = stations.select("id", "latitude", "longitude", F.lit(0.0).alias("worth"))
    pairs = best_within(located_requests(requests), places, shortlist, radius_col="radius").select("request_id", "id", "distance_km")
    wn = Window.partitionBy("request_id").orderBy("distance_km", "id")
    near = pairs.withColumn("rn", F.row_number().over(wn)).filter(F.col("rn") <= shortlist)
    route = (routes.filter(F.col("request_id").isNotNull() & F.col("station_ref").isNotNull())
             .groupBy("request_id", F.col("station_ref").alias("id"))
             .agg(F.min_by(F.struct("route_id", "duration_s"), F.col("route_id")).alias("r")))
    st = stations.select("id", "charger_type", blank_to_null(F.col("station_id")).alias("link"))
    snap = snapshot.select(F.col("station_id").alias("link"), F.col("occupancy_pct").alias("snap_pct"),
                           F.col("total").alias("snap_total"))
    # Stations meet the snapshot first: many have no link, and their pairs would all meet in one task.
    j = near.join(route, ["request_id", "id"], "left").join(st.join(snap, "link", "left"), "id", "left")
    distance = round_half_even(F.col("distance_km"), 2)
    has_route = F.col("r.duration_s").isNotNull()
    drive = F.when(has_route, round_half_even(F.col("r.duration_s") / 60.0, 1)).otherwise(F.lit(2.5) * F.col("distance"))
    own = F.when(F.coalesce(F.upper(F.col("charger_type")).contains("DC"), F.lit(False)), F.lit(4)).otherwise(F.lit(2))
    live = F.col("snap_pct").isNotNull()
    pct = F.when(live, F.col("snap_pct")).otherwise(F.lit(default_pct))
    total = F.when(live, F.greatest(own, F.col("snap_total"))).otherwise(own)
    scored = j.withColumn("distance", distance).withColumn("drive_minutes", drive).withColumn(
        "congestion_pct", pct.cast("int")).withColumn("total", total.cast("int")).withColumn(
        "active", round_half_even(F.col("congestion_pct") / 100.0 * F.col("total"), 0).cast("int")).withColumn(
        "available", F.greatest(F.col("total") - F.col("active"), F.lit(0)).cast("int")).withColumn(
        "wait_minutes", queue_wait(F.col("active"), F.col("available"), 10).cast("int")).withColumn(
        "score", round_half_even(F.lit(100.0) - F.lit(1.5) * F.col("drive_minutes")
                                 - F.lit(0.4) * F.col("congestion_pct") + F.lit(3.0) * F.col("available"), 1)).withColumn(
        "route_id", F.when(has_route, F.col("r.route_id")))
    ws = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("distance"), F.col("id"))
    return scored.withColumn("rank", F.row_number().over(ws)).filter(F.col("rank") <= k).select(
        "request_id", "rank", "id", "distance", "drive_minutes", "total", "available", "congestion_pct",
        "wait_minutes", "score", "route_id")


def delay_ranking(requests: DataFrame, stations: DataFrame, wait_minutes: float = 15.0) -> DataFrame:
    """Stations near each request ranked by travel (1 min per km) plus a predicted wait."""
    pairs = candidate_pairs(requests, stations)
    total = F.col("distance_km") + F.lit(wait_minutes)
    w = Window.partitionBy("request_id").orderBy("total_delay", "id")
    return pairs.select("request_id", "id", F.col("distance_km").alias("travel_minutes"),
                        F.lit(wait_minutes).alias("predicted_wait"), total.alias("total_delay")).withColumn(
        "score", F.lit(100.0) - F.col("total_delay")).select(
        "request_id", F.row_number().over(w).alias("rank"), "id", "travel_minutes", "predicted_wait",
        "total_delay", "score")
