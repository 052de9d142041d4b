"""Lookback windows, splits and positions against direct per-station computations."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from evcharge.operators import series


def brute_windows(rows, steps=10):
    df = pd.DataFrame(rows, columns=["station_id", "session_id", "connection_time", "disconnect_time", "kwh_delivered"])
    df = df.dropna(subset=["station_id", "connection_time", "disconnect_time", "kwh_delivered"])
    out = {}
    for st, g in df.groupby("station_id"):
        g = g.sort_values(["connection_time", "session_id", "kwh_delivered", "disconnect_time"]).reset_index(drop=True)
        feats = []
        for r in g.itertuples():
            c = r.connection_time
            feats.append([float(c.hour), float(c.day), float(c.weekday()),
                          (r.disconnect_time - c).total_seconds() / 60.0])
        for i in range(steps, len(g)):
            out[(st, i)] = (g.session_id[i], feats[i - steps:i], g.kwh_delivered[i])
    return out


def test_lookback_windows_match_per_station_windows(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up sessions: one busy station, several sparse ones (some days empty), repeats and ties.
    for i in range(600):
        st = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        c = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        rows.append((st, f"s{i:04d}", c, c + dt.timedelta(minutes=rnd.randint(-5, 600)), round(rnd.uniform(0, 40), 2)))
    rows += [rows[5], rows[5], ("a", "z", base, base, None)]
    df = spark.createDataFrame(rows, "station_id string, session_id string, connection_time timestamp, "
                                     "disconnect_time timestamp, kwh_delivered double")
    got = {(r.station_id, r.position): (r.session_id, [list(w) for w in r.window], r.target)
           for r in series.session_lookback_windows(df).collect()}
    want = brute_windows(rows)
    assert set(got) == set(want)
    for k, (sid, win, tgt) in want.items():
        g = got[k]
        assert g[0] == sid and g[2] == pytest.approx(tgt)
        assert len(g[1]) == len(win)
        for a, b in zip(g[1], win):
            assert a == pytest.approx(b)
