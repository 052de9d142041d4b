"""Grid-cell spatial joins return exactly the pairs a brute-force comparison finds."""

from __future__ import annotations

import math
import random

import pytest

from evcharge.operators import spatial

R = 6371.0


def hav(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    a = min(1.0, max(0.0, a))
    return 2 * R * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


@pytest.fixture(scope="module")
def points():
    rnd = random.Random(7)
    stations = [(i, rnd.uniform(18, 20), rnd.uniform(72, 74)) for i in range(400)]
    # Made-up edge positions: near a pole, on both sides of the date line, at the equator.
    stations += [(1000, 89.95, 10.0), (1001, 89.97, -170.0), (1002, 0.0, 179.99), (1003, 0.01, -179.99),
                 (1004, -89.99, 45.0), (1005, 0.0, 0.0)]
    origins = [(i, rnd.uniform(18, 20), rnd.uniform(72, 74), rnd.choice([1.0, 5.0, 10.0, 50.0, None])) for i in range(150)]
    origins += [(900, 89.99, 100.0, 20.0), (901, 0.0, -179.995, 5.0), (902, -89.999, 0.0, 10.0), (903, 0.0, 0.0, 0.0)]
    return stations, origins


@pytest.mark.parametrize("k", [1, 8])
def test_best_stations_hold_every_first_k_and_few_others(spark, points, k):
    stations, origins = points
    # Copies of one place, and a station without a worth, which ranks last.
    placed = [(i, lat, lng, float(i % 7)) for i, lat, lng in stations] + [(2000 + i, 19.0, 73.0, 3.0) for i in range(50)] + [(3000, 19.0, 73.0, None)]
    st = spark.createDataFrame(placed, "id long, latitude double, longitude double, worth double")
    og = spark.createDataFrame([(*o[:3], o[3] or 10.0) for o in origins], "request_id long, lat double, lng double, radius_km double")
    rows = spatial.best_within(og, st, k, per_km=0.5).collect()
    got = {(r.request_id, r.id) for r in rows}
    assert len(got) == len(rows)
    most = 0
    for o in origins:
        near = sorted((worth is None, -((worth or 0) - 0.5 * d), i) for i, lat, lng, worth in placed if (d := hav(o[1], o[2], lat, lng)) <= (o[3] or 10.0))
        assert {(o[0], i) for *_, i in near[:k]} <= got
        most = max(most, sum(r.request_id == o[0] for r in rows))
    cells = 16
    assert most <= cells * (k + 1)


def test_radius_join_matches_brute_force(spark, points):
    stations, origins = points
    st = spark.createDataFrame(stations, "id long, latitude double, longitude double")
    og = spark.createDataFrame(origins, "request_id long, lat double, lng double, radius_km double").fillna(
        {"radius_km": 10.0})
    got = {(r.request_id, r.id) for r in spatial.stations_within(og, st).collect()}
    want = {(o[0], s[0]) for o in origins for s in stations
            if hav(o[1], o[2], s[1], s[2]) <= (o[3] if o[3] is not None else 10.0)}
    assert got == want and len(want) > 100


def test_box_join_matches_brute_force(spark, points):
    stations, _ = points
    rnd = random.Random(3)
    boxes = []
    for i in range(120):
        la, ln = rnd.uniform(17, 21), rnd.uniform(71, 75)
        boxes.append((i, la, la + rnd.uniform(0, 2), ln, ln + rnd.uniform(0, 2)))
    # Made-up junk boxes: the whole world, a huge latitude span and one beyond any coordinate.
    boxes += [(500, -90.0, 90.0, -180.0, 180.0), (501, -1e6, 1e6, 72.0, 72.5), (502, 95.0, 99.0, 0.0, 1.0)]
    st = spark.createDataFrame(stations, "id long, latitude double, longitude double")
    bx = spark.createDataFrame(boxes, "trip_id long, lat_min double, lat_max double, lng_min double, lng_max double")
    got = {(r.trip_id, r.id) for r in spatial.stations_in_boxes(bx, st).collect()}
    want = {(b[0], s[0]) for b in boxes for s in stations if b[1] <= s[1] <= b[2] and b[3] <= s[2] <= b[4]}
    assert got == want


def test_corridor_join_matches_brute_force(spark, points):
    stations, _ = points
    rnd = random.Random(11)
    segs = []
    for trip in range(40):
        la, ln = rnd.uniform(18, 20), rnd.uniform(72, 74)
        for seq in range(rnd.randint(1, 6)):
            la2, ln2 = la + rnd.uniform(-0.8, 0.8), ln + rnd.uniform(-0.8, 0.8)
            segs.append((trip, seq, la, ln, la2, ln2))
            la, ln = la2, ln2
    segs.append((99, 0, 19.0, 73.0, 19.0, 73.0))
    st = spark.createDataFrame(stations, "id long, latitude double, longitude double")
    sg = spark.createDataFrame(segs, "trip_id long, seq int, lat1 double, lng1 double, lat2 double, lng2 double")
    got = {(r.trip_id, r.id) for r in spatial.stations_near_segments(sg, st, "trip_id").collect()}
    want = {(g[0], s[0]) for g in segs for s in stations if seg_dist(s[1], s[2], *g[2:]) <= 0.05}
    assert got == want and len(want) > 20


def test_far_segments_cost_nothing(spark):
    from evcharge.operators.spatial import stations_near_segments

    # Made-up trips: one runs through a station and on to a coordinate that is no place on Earth.
    segments = spark.createDataFrame([(1, 10.0, 70.0, 1e9, 70.0), (2, 10.0, 70.0, 10.0, 71.0), (3, 500.0, 500.0, 501.0, 500.0)],
                                     "trip_id long, lat1 double, lng1 double, lat2 double, lng2 double")
    stations = spark.createDataFrame([(7, 12.0, 70.01), (8, 10.01, 70.5)], "id long, latitude double, longitude double")
    got = {(r.trip_id, r.id) for r in stations_near_segments(segments, stations, "trip_id").collect()}
    assert got == {(1, 7), (2, 8)}
