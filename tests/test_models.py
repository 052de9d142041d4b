"""Model quality laws on the test tables, planted signals and forecast-run bookkeeping."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from evcharge.models import arima
from evcharge.models.session_energy import predict_session_energy, split_samples
from evcharge.operators import series
from evcharge.plans import forecasting as fc


def test_ar_recovers_planted_coefficients():
    rng = np.random.default_rng(0)
    d = np.zeros(5000)
    for t in range(2, len(d)):
        d[t] = 0.6 * d[t - 1] - 0.3 * d[t - 2] + rng.normal()
    coef = arima.fit_ar(d, 2)
    assert coef == pytest.approx([0.6, -0.3], abs=0.05)
    levels = np.cumsum(d)
    fc_ = arima.forecast_ar_levels(levels, coef, 3)
    step1 = levels[-1] + coef[0] * d[-1] + coef[1] * d[-2]
    assert fc_[0] == pytest.approx(step1)


def test_order_search_finds_seasonal_term():
    rng = np.random.default_rng(1)
    n = 24 * 60
    season = 3 * np.sin(2 * np.pi * np.arange(n) / 24)
    y = np.cumsum(rng.normal(size=n)) * 0.05 + season + rng.normal(scale=0.3, size=n)
    best = arima.select_order(y, 24)
    assert best["n_candidates"] == 64
    assert best["seasonal_p"] + best["seasonal_q"] + best["seasonal_d"] >= 1


def test_arrival_forecast_laws(spark, sf001):
    hourly = fc.hourly_demand_by_station_job(spark, sf001).toPandas()
    f = fc.forecast_arrivals_job(spark, sf001).toPandas()
    assert np.isfinite(f.forecast).all() and (f.forecast >= 0).all()
    for st, g in hourly.groupby("station_id"):
        g = g.sort_values("hour_ts")
        fut = f[(f.station_id == st) & (f.kind == "future")].sort_values("step")
        expected = [g.hour_ts.max() + np.timedelta64(h, "h") for h in range(1, 25)]
        assert list(fut.hour_ts) == expected
        n_train = int(np.floor(0.8 * len(g)))
        test = f[(f.station_id == st) & (f.kind == "test")].sort_values("step")
        y = g.n_sessions.to_numpy()[n_train:]
        mean = g.n_sessions.to_numpy()[:n_train].mean()
        assert np.sqrt(np.mean((y - test.forecast.to_numpy()) ** 2)) <= 2 * np.sqrt(np.mean((y - mean) ** 2))


def test_energy_forecast_beats_seasonal_naive(spark, sf001, tmp_path):
    path = str(tmp_path / "energy_model")
    e = fc.forecast_energy_job(spark, sf001, model_path=path).toPandas()
    assert os.path.isdir(path)
    feats = fc.energy_features_job(spark, sf001).toPandas()
    t = e[e.kind == "test"].merge(feats[["hour_ts", "kwh_lag24"]], on="hour_ts")
    assert len(t) == len(feats) - int(np.floor(0.8 * len(feats)))
    assert np.sqrt(np.mean((t.actual_kwh - t.predicted_kwh) ** 2)) <= np.sqrt(np.mean((t.actual_kwh - t.kwh_lag24) ** 2))
    fut = e[e.kind == "future"].sort_values("step")
    assert list(fut.step) == list(range(1, 25)) and (fut.predicted_kwh >= 0).all()


def test_session_energy_not_worse_than_mean(spark, sf001):
    p = fc.predict_session_energy_job(spark, sf001).toPandas()
    samples = split_samples(series.session_lookback_windows(spark.read.parquet(os.path.join(sf001, "charge_sessions.parquet"))))
    mean = samples.filter("role != 'test'").select(F.avg("target")).first()[0]
    assert len(p) == samples.filter("role = 'test'").count()
    assert np.sqrt(np.mean((p.actual - p.predicted) ** 2)) <= np.sqrt(np.mean((p.actual - mean) ** 2)) + 1e-9


def test_session_energy_finds_planted_signal(spark):
    rng = np.random.default_rng(9)
    rows = []
    # Made-up samples whose energy follows from the stay of the session before.
    for i in range(1200):
        window = rng.uniform(0, 100, (10, 4))
        rows.append((f"s{i % 4}", 10 + i // 4, f"x{i}", window.tolist(), float(0.2 * window[9, 3] + rng.normal())))
    samples = spark.createDataFrame(
        rows, "station_id string, position long, session_id string, window array<array<double>>, target double")
    p = predict_session_energy(samples).toPandas()
    assert len(p) == 240
    assert np.sqrt(np.mean((p.actual - p.predicted) ** 2)) < 0.5 * p.actual.std()


def test_cluster_laws(spark, sf001):
    cl = fc.cluster_stations_job(spark, sf001).toPandas()
    z = fc.standardized_usage_vectors_job(spark, sf001).toPandas()
    m = cl.merge(z, on="station_id")
    pts = np.stack(m.z.to_numpy())
    ids = sorted(m.cluster_id.unique())
    assert ids == list(range(min(4, len(m))))
    cents = {k: pts[m.cluster_id.to_numpy() == k].mean(0) for k in ids}
    for i in range(len(m)):
        own = ((pts[i] - cents[m.cluster_id[i]]) ** 2).sum()
        assert own <= min(((pts[i] - c) ** 2).sum() for c in cents.values()) + 1e-9
    firsts = [m[m.cluster_id == k].station_id.min() for k in ids]
    assert firsts == sorted(firsts)
    prof = fc.cluster_profiles_job(spark, sf001).toPandas()
    assert sorted(prof.cluster_id) == ids and prof["size"].sum() == len(m)


def test_hybrid_runs_increase(spark, sf001, tmp_path):
    store = str(tmp_path / "forecasts")
    first = fc.hybrid_forecast_job(spark, sf001, target=store).toPandas()
    second = fc.hybrid_forecast_job(spark, sf001, target=store).toPandas()
    assert len(first) == len(second) == 24
    assert second.run_id.iloc[0] == first.run_id.iloc[0] + 1
    peak = second[second.is_peak]
    assert len(peak) == 1 and peak.load_kwh.iloc[0] == second.load_kwh.max()
    assert peak.step.iloc[0] == second[second.load_kwh == second.load_kwh.max()].step.min()
    metrics = spark.read.parquet(store + "_metrics")
    assert metrics.select("run_id").distinct().count() == 2
