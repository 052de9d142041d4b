"""Spatial joins as grid-cell equi-joins, and route geometry.

Spark has no spatial index, and a bare distance predicate between two tables
plans as a nested loop. Every spatial join here instead puts each station in
one grid cell and expands the query side (a search circle, a box or a padded
route segment) to the cells it may touch; the equi-join on the cell key runs
as an ordinary shuffle or broadcast join, and the exact predicate is applied
to the matched pairs only. Work grows with the number of true neighbours,
not with the product of the table sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evcharge.functions.geo import EARTH_RADIUS_KM, haversine_km, segment_distance_deg
from evcharge.session import ship_package

DEFAULT_CELL_DEG = 0.2
_EPS_DEG = 1e-9
GEOJSON_LINE = "struct<type:string,coordinates:array<array<double>>>"


def _n_lng_cells(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def cell_row(lat: Column, cell_deg: float) -> Column:
    return F.floor(lat / F.lit(cell_deg)).cast("long")


def cell_col(lng: Column, cell_deg: float) -> Column:
    return F.pmod(F.floor(lng / F.lit(cell_deg)).cast("long"), F.lit(_n_lng_cells(cell_deg)))


def station_cells(stations: DataFrame, cell_deg: float, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Stations with the (row, col) of the one grid cell that holds them."""
    return stations.withColumn("cell_r", cell_row(F.col(lat), cell_deg)).withColumn(
        "cell_c", cell_col(F.col(lng), cell_deg))


def _col_range(lng_lo: Column, lng_hi: Column, full: Column, cell_deg: float) -> Column:
    n = _n_lng_cells(cell_deg)
    lo = F.floor(lng_lo / F.lit(cell_deg)).cast("long")
    hi = F.floor(lng_hi / F.lit(cell_deg)).cast("long")
    wide = full | (hi - lo + 1 >= n)
    return F.when(wide, F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, F.lit(n)))))


def circle_cells(lat: Column, lng: Column, radius_km: Column, cell_deg: float) -> tuple[Column, Column]:
    """Cell rows and columns covering the spherical cap of ``radius_km`` around a point.

    The latitude half-width is r / R; the longitude half-width is
    asin(sin(r / R) / cos(lat)), which bounds the cap exactly; a cap that
    reaches a pole takes every longitude. Longitudes wrap at ±180°.
    """
    ang = radius_km / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(ang) + F.lit(_EPS_DEG)
    lat_lo = F.greatest(lat - dlat, F.lit(-90.0))
    lat_hi = F.least(lat + dlat, F.lit(90.0))
    ratio = F.sin(ang) / F.cos(F.radians(lat))
    full = (lat + dlat >= 90.0) | (lat - dlat <= -90.0) | (ratio >= 1.0) | (ang >= F.lit(math.pi / 2))
    dlng = F.when(full, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + F.lit(_EPS_DEG))
    rows = F.sequence(cell_row(lat_lo, cell_deg), cell_row(lat_hi, cell_deg))
    cols = _col_range(lng - dlng, lng + dlng, full, cell_deg)
    return rows, cols


def valid_point(lat: str, lng: str) -> Column:
    return F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def origin_cells(origins: DataFrame, radius_col: str, cell_deg: float) -> DataFrame:
    """Each usable origin once for every grid cell that its search circle may touch."""
    o = origins.filter(valid_point("lat", "lng") & F.col(radius_col).isNotNull())
    rows, cols = circle_cells(F.col("lat"), F.col("lng"), F.col(radius_col), cell_deg)
    return o.withColumn("cell_r", F.explode(rows)).withColumn("cell_c", F.explode(cols))


def stations_within(origins: DataFrame, stations: DataFrame, radius_col: str = "radius_km",
                    cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """All (origin, station) pairs with haversine distance <= the origin's radius.

    ``origins`` needs lat, lng and ``radius_col``; ``stations`` needs latitude
    and longitude. The result keeps every column of both sides and adds
    ``distance_km`` (unrounded). The comparison includes the bound.
    """
    o = origin_cells(origins, radius_col, cell_deg)
    s = station_cells(stations.filter(valid_point("latitude", "longitude")), cell_deg)
    d = haversine_km(F.col("lat"), F.col("lng"), F.col("latitude"), F.col("longitude"))
    return (o.join(s, ["cell_r", "cell_c"]).drop("cell_r", "cell_c")
            .withColumn("distance_km", d).filter(F.col("distance_km") <= F.col(radius_col)))


def _blocks(cells: DataFrame, name: str, size: int) -> DataFrame:
    """The rows of each grid cell as arrays of about ``size`` rows, so a busy cell has many."""
    keys, columns = ["cell_r", "cell_c"], [c for c in cells.columns if c not in ("cell_r", "cell_c")]
    parts = cells.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    return cells.join(parts, keys).groupBy(*keys, F.pmod(F.xxhash64(*columns), "parts").alias("part")).agg(
        F.collect_list(F.struct(*columns)).alias(name)).drop("part")


def _unit_vectors(lat: pa.Array, lng: pa.Array) -> np.ndarray:
    lat, lng = (np.radians(c.to_numpy(zero_copy_only=False)) for c in (lat, lng))
    return np.column_stack((np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)))


def best_within(origins: DataFrame, stations: DataFrame, k: int, per_km: float = 1.0, slack: float = 0.0,
                radius_col: str = "radius_km", cell_deg: float = DEFAULT_CELL_DEG, key: str = "request_id") -> DataFrame:
    """The pairs of ``stations_within`` that can be among an origin's ``k`` best, and few others.

    A station's value for an origin is its ``worth`` less ``per_km`` for each km
    between them. Callers rank the pairs by a score of their own, ties by station
    id; ``slack`` is how far that score may lie from the value, as by rounding.
    Blocks of origins meet blocks of stations of the same grid cell, dealt evenly
    over the tasks, and only pairs near a block's ``k`` best values leave a task.
    The result is dealt by ``key``, the origins' id, over as many tasks.
    """
    # Of stations alike in place and worth only the first k can be chosen.
    alike = Window.partitionBy("latitude", "longitude", "worth").orderBy("id")
    s = (stations.filter(valid_point("latitude", "longitude")).withColumn("_nth", F.row_number().over(alike))
         .filter(F.col("_nth") <= k).drop("_nth"))
    margin_km = 0.001  # far above the error of distances from unit vectors

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for near, there in zip(batch.column("origins"), batch.column("stations")):
                near, there = pa.RecordBatch.from_struct_array(near.values), pa.RecordBatch.from_struct_array(there.values)
                places = _unit_vectors(there["latitude"], there["longitude"]).T
                worth = np.nan_to_num(there["worth"].cast(pa.float64()).to_numpy(zero_copy_only=False), nan=-np.inf, posinf=np.inf, neginf=-np.inf)
                for start in range(0, near.num_rows, 128):
                    some = near.slice(start, 128)
                    chord = np.sqrt(np.maximum(2 - 2 * (_unit_vectors(some["lat"], some["lng"]) @ places), 0))
                    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
                    radius = some[radius_col].cast(pa.float64()).to_numpy(zero_copy_only=False)[:, None]
                    value = worth - per_km * km
                    least = np.full((some.num_rows, 1), -np.inf)
                    if there.num_rows > k:
                        sure = np.where(km <= radius - margin_km, value, -np.inf)
                        least = np.partition(sure, -k, axis=1)[:, [-k]]
                    rows, found = np.nonzero((km <= radius + margin_km) & (value >= least - 2 * (slack + per_km * margin_km)))
                    yield pa.RecordBatch.from_arrays(some.take(pa.array(rows)).columns + there.take(pa.array(found)).columns,
                                                     names=some.schema.names + there.schema.names)

    spark = origins.sparkSession
    ship_package(spark)
    blocks = _blocks(origin_cells(origins, radius_col, cell_deg), "origins", 8192).join(
        _blocks(station_cells(s, cell_deg), "stations", 8192), ["cell_r", "cell_c"]).select("origins", "stations")
    # Blocks are few and small but hold much work, so their number of tasks does not follow their size.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    schema = T.StructType(origins.schema.fields + s.schema.fields)
    d = haversine_km(F.col("lat"), F.col("lng"), F.col("latitude"), F.col("longitude"))
    return blocks.repartition(tasks).mapInArrow(leading, schema).withColumn("distance_km", d).filter(
        F.col("distance_km") <= F.col(radius_col)).repartition(tasks, key)


def stations_in_boxes(boxes: DataFrame, stations: DataFrame, cell_deg: float = 0.5, across: int = 8) -> DataFrame:
    """(box, station) pairs with the station inside the box, bounds inclusive.

    ``boxes`` needs lat_min, lat_max, lng_min, lng_max. The grid has levels,
    each with cells twice as wide as the one below. A station has one cell on
    every level; a box is looked up on the lowest level where it is at most
    ``across`` cells wide, so a huge box needs no more keys than a small one.
    Cell keys are computed from coordinates clamped to ±1000 degrees on both
    sides, which is monotone, so junk coordinates stay exact without
    overflowing the keys.
    """
    top = max(0, math.ceil(math.log2(2000.0 / (across * cell_deg))))

    def clamp(c):
        return F.least(F.greatest(F.col(c), F.lit(-1000.0)), F.lit(1000.0))

    def cell(c):
        return F.floor(clamp(c) / (F.lit(cell_deg) * F.pow(F.lit(2.0), F.col("cell_l")))).cast("long")

    s = stations.withColumn("cell_l", F.explode(F.sequence(F.lit(0), F.lit(top))))
    s = s.withColumns({"cell_r": cell("latitude"), "cell_c": cell("longitude")})
    width = F.greatest(clamp("lat_max") - clamp("lat_min"), clamp("lng_max") - clamp("lng_min"))
    # The logarithm of zero is null, which greatest and least pass over.
    level = F.least(F.greatest(F.ceil(F.log2(width / (across * cell_deg))), F.lit(0)), F.lit(top)).cast("int")
    b = boxes.filter(F.col("lat_min").isNotNull() & F.col("lng_min").isNotNull()
                     & F.col("lat_max").isNotNull() & F.col("lng_max").isNotNull()
                     & ~F.isnan("lat_min") & ~F.isnan("lat_max") & ~F.isnan("lng_min") & ~F.isnan("lng_max")
                     & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lng_min") <= F.col("lng_max")))
    inside = (F.col("latitude").between(F.col("lat_min"), F.col("lat_max"))
              & F.col("longitude").between(F.col("lng_min"), F.col("lng_max")))
    b = (b.withColumn("cell_l", level)
         .withColumn("cell_r", F.explode(F.sequence(cell("lat_min"), cell("lat_max"))))
         .withColumn("cell_c", F.explode(F.sequence(cell("lng_min"), cell("lng_max")))))
    keys = ["cell_l", "cell_r", "cell_c"]
    return b.join(s, keys).drop(*keys).filter(inside)


def route_points(routes: DataFrame, geometry: str = "geometry") -> Column:
    """The GeoJSON LineString's points swapped to [lat, lng], as array<array<double>>."""
    coords = F.from_json(F.col(geometry), GEOJSON_LINE)["coordinates"]
    return F.transform(coords, lambda p: F.array(p[1], p[0]))


def segment_structs(points: Column) -> Column:
    """Consecutive point pairs of an array<array<double>> [lat, lng] as segment structs."""
    n = F.size(points)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.struct(
        i.alias("seq"), points[i][0].alias("lat1"), points[i][1].alias("lng1"),
        points[i + 1][0].alias("lat2"), points[i + 1][1].alias("lng2")))


def with_route_points(routes: DataFrame, out: str = "points") -> DataFrame:
    """Parse each route's GeoJSON once into a column of [lat, lng] points.

    Segment builders index the points array inside lambdas; reading a plain
    column there keeps the JSON from being parsed again for every segment.
    """
    return routes.select("*", route_points(routes).alias(out))


def route_segments(routes: DataFrame, key: str = "route_id") -> DataFrame:
    """One row per consecutive point pair of each route, in latitude-longitude order."""
    pts = with_route_points(routes.select(key, "geometry"))
    return pts.select(key, F.explode(segment_structs(F.col("points"))).alias("s")).select(
        key, F.col("s.seq").cast("int").alias("seq"), "s.lat1", "s.lng1", "s.lat2", "s.lng2")


def route_lengths(routes: DataFrame, key: str = "route_id", minutes_per_km: float = 1.8) -> DataFrame:
    """Polyline length in km (1 dp, half up) and minutes = unrounded km * 1.8 (half up).

    The length is a left fold of segment haversines inside each row, so a route
    is never split across tasks.
    """
    pts = with_route_points(routes.select(key, "geometry")).filter(F.size("points") >= 2)
    segs = segment_structs(F.col("points"))
    km = F.aggregate(segs, F.lit(0.0), lambda acc, s: acc + haversine_km(s["lat1"], s["lng1"], s["lat2"], s["lng2"]))
    return pts.select(key, km.alias("_km")).select(
        key, (F.round(F.col("_km") * 10.0, 0) / 10.0).alias("length_km"),
        F.round(F.col("_km") * minutes_per_km, 0).cast("long").alias("drive_minutes"))


def stations_near_segments(segments: DataFrame, stations: DataFrame, key: str, max_deg: float = 0.05,
                           cell_deg: float = 0.1) -> DataFrame:
    """(key, station id) pairs with some segment within ``max_deg`` planar degrees of the station.

    Long segments are cut into pieces no longer than ``cell_deg`` before their
    padded bounding boxes are expanded to grid cells, so a diagonal segment
    does not cover a large empty square. Only the part of a segment near the
    stations' extent is cut, so a stray coordinate costs nothing. The exact
    distance is always measured to the original segment.
    """
    pad = max_deg + _EPS_DEG
    extent = stations.select(F.struct(*[f(c).alias(f"{c}_{n}") for c in ("latitude", "longitude")
                                        for n, f in (("min", F.min), ("max", F.max))])).scalar()
    segments = segments.withColumn("_extent", extent)

    def inside(a: str, b: str, side: str) -> tuple[Column, Column]:
        """Where, from 0 to 1 along the segment, it enters and leaves the padded extent on one axis."""
        low, high = F.col(f"_extent.{side}_min") - pad, F.col(f"_extent.{side}_max") + pad
        step = F.col(b) - F.col(a)
        t = [F.try_divide(edge - F.col(a), step) for edge in (low, high)]
        flat = F.col(a).between(low, high)
        return (F.when(step != 0, F.least(*t)).when(flat, 0.0).otherwise(2.0),
                F.when(step != 0, F.greatest(*t)).when(flat, 1.0).otherwise(-1.0))

    (lat_in, lat_out), (lng_in, lng_out) = inside("lat1", "lat2", "latitude"), inside("lng1", "lng2", "longitude")
    segments = segments.withColumns({"t0": F.greatest(F.lit(0.0), lat_in, lng_in), "t1": F.least(F.lit(1.0), lat_out, lng_out)})
    segments = segments.filter("t0 <= t1").drop("_extent")
    seg_len = F.hypot(F.col("lat2") - F.col("lat1"), F.col("lng2") - F.col("lng1")) * (F.col("t1") - F.col("t0"))
    n_pieces = F.greatest(F.lit(1), F.ceil(seg_len / F.lit(cell_deg)).cast("int"))
    pieces = segments.withColumn("n", n_pieces).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    f0 = F.col("t0") + (F.col("t1") - F.col("t0")) * F.col("i") / F.col("n")
    f1 = F.col("t0") + (F.col("t1") - F.col("t0")) * (F.col("i") + 1) / F.col("n")
    la0 = F.col("lat1") + f0 * (F.col("lat2") - F.col("lat1"))
    la1 = F.col("lat1") + f1 * (F.col("lat2") - F.col("lat1"))
    ln0 = F.col("lng1") + f0 * (F.col("lng2") - F.col("lng1"))
    ln1 = F.col("lng1") + f1 * (F.col("lng2") - F.col("lng1"))
    rows = F.sequence(cell_row(F.least(la0, la1) - pad, cell_deg), cell_row(F.greatest(la0, la1) + pad, cell_deg))
    cols = _col_range(F.least(ln0, ln1) - pad, F.greatest(ln0, ln1) + pad, F.lit(False), cell_deg)
    covered = pieces.withColumn("cell_r", F.explode(rows)).withColumn("cell_c", F.explode(cols))
    s = station_cells(stations.select("id", "latitude", "longitude"), cell_deg)
    dist = segment_distance_deg(F.col("latitude"), F.col("longitude"), F.col("lat1"), F.col("lng1"),
                                F.col("lat2"), F.col("lng2"))
    return (covered.join(s, ["cell_r", "cell_c"]).filter(dist <= max_deg)
            .select(key, "id").dropDuplicates([key, "id"]))
