"""Landed-line typing, one-time loads, upserts, user-input parsing and the store fallback."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest

from evcharge.plans import network
from evcharge.sources.sessions import load_sessions_with_fallback
from evcharge.sources.stations import ingest_stations

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
RFC = re.compile(r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$")
DEC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def clean(text):
    if text is None:
        return None
    s = text.strip()
    return None if s == "" or s.lower() in ("nan", "nat") else s


def parse_ts(text):
    s = clean(text)
    if s is None:
        return None
    m = ISO.match(s)
    try:
        if m:
            frac = (m.group(3) or ".0")[1:].ljust(6, "0")
            off = m.group(4) or "+00:00"
            off = "+00:00" if off == "Z" else off
            return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{off}").astimezone(dt.timezone.utc)
        m = RFC.match(s)
        if m:
            return dt.datetime.strptime(m.group(1), "%d %b %Y %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return None


def parse_kwh(text):
    s = clean(text)
    if s is None or not DEC.match(s):
        return None
    v = float(s)
    return None if math.isnan(v) else v


def test_station_load_counts(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "charge_stations.parquet"))
    written, counts = ingest_stations(raw, str(tmp_path / "st"))
    assert counts["loaded"] + counts["skipped"] == raw.count()
    assert written.count() == counts["loaded"]
    _, again = ingest_stations(raw, str(tmp_path / "st"))
    assert again["written"] is False
    assert network.map_stations_job(spark, sf001).count() == written.filter("is_active").count()


def py_entries(text):
    if text is None:
        return []
    try:
        v = json.loads(text)
    except ValueError:
        return []
    if not isinstance(v, list) or not all(isinstance(e, dict) for e in v):
        return []
    return [{k: (x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":"))) for k, x in e.items()}
            for e in v]


def test_fallback_reads_landing_when_store_empty(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "charge_sessions.parquet"))
    lines = spark.read.parquet(os.path.join(sf001, "session_uploads.parquet"))
    assert load_sessions_with_fallback(stored, lines).select("source").distinct().collect()[0].source == "store"
    empty = load_sessions_with_fallback(stored.limit(0), lines)
    assert empty.count() == lines.count()
    assert {r.source for r in empty.select("source").distinct().collect()} == {"landing"}
