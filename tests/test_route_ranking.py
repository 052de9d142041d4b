"""Smart routes: how the pairs of requests and stations travel between tasks."""

from __future__ import annotations

from evcharge.operators import ranking


def test_pairs_are_never_dealt_by_the_stations_link(spark, capsys):
    """Most stations may have no link; their pairs would then all meet in one task."""
    requests = spark.createDataFrame([(1, 19.0, 73.0, None)], "request_id long, lat double, lng double, radius_km double")
    stations = spark.createDataFrame([(1, 19.0, 73.0, "DC", None)], "id long, latitude double, longitude double, charger_type string, station_id string")
    routes = spark.createDataFrame([], "route_id long, request_id long, station_ref long, duration_s double")
    snapshot = spark.createDataFrame([("a", 50, 2)], "station_id string, occupancy_pct int, total int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ranking.rank_smart_routes(requests, stations, routes, snapshot)
        found.explain("formatted")
        assert [(r.id, r.congestion_pct) for r in found.collect()] == [(1, 35)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    nodes = [n for n in capsys.readouterr().out.split("\n\n") if "hashpartitioning(link#" in n]
    assert nodes and not any("request_id" in n for n in nodes)
