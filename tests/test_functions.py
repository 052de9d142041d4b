"""Scalar expressions: distances, levels, power parsing, probabilities, stand-ins, rounding, time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from evcharge.functions import (
    arrival_probability,
    congestion_level,
    haversine_km,
    hour_label,
    parse_power_kw,
    parse_utc_text,
    placeholder_counts,
    round_half_even,
    segment_distance_deg,
    weekday,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_haversine(spark):
    assert one(spark, haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))) == pytest.approx(111.1949, abs=1e-4)
    assert one(spark, haversine_km(F.lit(19.076), F.lit(72.8777), F.lit(18.5204), F.lit(73.8567))) == pytest.approx(
        120.1523, abs=1e-4)
    assert one(spark, haversine_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0))) is None


def test_segment_distance(spark):
    seg = [F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)]
    assert one(spark, segment_distance_deg(F.lit(0.03), F.lit(0.5), *seg)) == pytest.approx(0.03)
    assert one(spark, segment_distance_deg(F.lit(0.0), F.lit(1.1), *seg)) == pytest.approx(0.1)
    point = [F.lit(1.0), F.lit(1.0), F.lit(1.0), F.lit(1.0)]
    assert one(spark, segment_distance_deg(F.lit(1.0), F.lit(2.0), *point)) == pytest.approx(1.0)


def test_levels(spark):
    assert [one(spark, congestion_level(F.lit(v))) for v in (39, 40, 69, 70)] == ["Low", "Moderate", "Moderate", "Busy"]


def test_power(spark):
    got = [one(spark, parse_power_kw(F.lit(t))) for t in ("50 kW", "7.4", "50 KW", "", "150kW", "n/a")]
    assert got == [50.0, 7.4, 22.0, 22.0, 150.0, 22.0]


def test_arrival_probability(spark):
    assert one(spark, arrival_probability(F.lit(1.0))) == pytest.approx(0.00277392, abs=1e-8)


@pytest.mark.parametrize("name,expected", [("Alpha", (7, 0)), ("Beta", (3, 2)), ("Delta", (8, 8))])
def test_placeholder_counts(spark, name, expected):
    c = one(spark, placeholder_counts(F.lit(name)))
    assert (c.total, c.active) == expected


def test_placeholder_matches_python_md5(spark):
    # Made-up names, including non-ASCII, spaces and an empty string.
    names = ["Alpha", "  padded  ", "Ünïcode Stätion", "", "x" * 300, "Station-17"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", placeholder_counts(F.col("n")).alias("c")).collect()
    for r in rows:
        h = int(hashlib.md5(r.n.encode("utf-8")).hexdigest(), 16)
        total = h % 7 + 2
        assert (r.c.total, r.c.active) == (total, h % (total + 1))


def test_round_half_even(spark):
    vals = [(2.5, 0, 2.0), (3.5, 0, 4.0), (1.015, 2, 1.01), (0.125, 2, 0.12), (-2.5, 0, -2.0)]
    for x, d, want in vals:
        assert one(spark, round_half_even(F.lit(x), d)) == pytest.approx(want)


def test_time_helpers(spark):
    ts = F.lit("2024-01-15 13:00:00").cast("timestamp")
    assert one(spark, weekday(ts)) == 0
    assert one(spark, hour_label(ts)) == "01 PM"
    assert one(spark, hour_label(F.lit("2024-01-15 00:30:00").cast("timestamp"))) == "12 AM"


@pytest.mark.parametrize("text,expected", [
    ("Thu, 04 Jan 2024 06:15:12 GMT", "2024-01-04 06:15:12"),
    ("2024-01-04 06:15:12", "2024-01-04 06:15:12"),
    ("2024-01-04T06:15:12Z", "2024-01-04 06:15:12"),
    ("2024-01-04 06:15:12+00:00", "2024-01-04 06:15:12"),
    ("2024-01-04T11:45:12+05:30", "2024-01-04 06:15:12"),
    ("2024-01-04 06:15:12.123456", "2024-01-04 06:15:12.123456"),
    ("2024-01-04 06:15:12.5", "2024-01-04 06:15:12.5"),
    ("oops", None), ("31/02/2024 25:61", None), ("2024-02-31 10:00:00", None), ("", None),
])
def test_parse_utc_text(spark, text, expected):
    got = one(spark, F.date_format(parse_utc_text(F.lit(text)), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if expected is None:
        assert got is None
    else:
        want = expected if "." in expected else expected + ".000000"
        assert got == want.ljust(26, "0")
