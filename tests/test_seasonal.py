"""Seasonal arrival forecasts: planted seasons are found, and errors stay within those of plain forecasts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from evcharge.models.seasonal import Order, SeasonalSeries, long_enough, seasonal_forecasts
from evcharge.plans import forecasting


def rmse(actual, forecast):
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(forecast)) ** 2)))


def test_planted_season_is_recovered():
    rng = np.random.default_rng(2)
    day = 20 + 10 * np.sin(np.arange(24) / 24 * 2 * np.pi) + rng.normal(0, 3, 24)
    noise = np.zeros(24 * 120)
    for t in range(1, len(noise)):
        noise[t] = 0.6 * noise[t - 1] + rng.normal(0, 1)
    levels = np.tile(day, 120) + noise
    model = SeasonalSeries(levels[:-48])
    order = model.best_order()
    assert order.seasonal_d or order.seasonal_p
    ahead = model.forecast(order, 48)
    assert rmse(levels[-48:], ahead) < 2.2 < rmse(levels[-48:], np.full(48, levels.mean())) / 3
    # The coefficient of a known process comes back, and its forecast dies down to the mean.
    flat = SeasonalSeries(10 + noise)
    coef, _ = flat.fit(Order(1, 0, 0, 0, 0))
    assert coef[0] == pytest.approx(0.6, abs=0.05)
    assert flat.forecast(Order(1, 0, 0, 0, 0), 200)[-1] == pytest.approx((10 + noise).mean(), abs=0.1)


def test_moving_average_terms_reach_only_their_lags():
    rng = np.random.default_rng(3)
    shocks = rng.normal(0, 1, 24 * 200)
    levels = 50 + shocks + 0.8 * np.concatenate(([0], shocks[:-1]))
    model = SeasonalSeries(levels)
    coef, _ = model.fit(Order(0, 1, 0, 0, 0))
    assert coef[0] == pytest.approx(0.8, abs=0.05)
    ahead = model.forecast(Order(0, 1, 0, 0, 0), 3)
    assert ahead[0] == pytest.approx(50 + 0.8 * shocks[-1], abs=0.3) and ahead[1] == ahead[2] == pytest.approx(50, abs=0.2)


def test_short_series_get_all_rows(spark):
    rows = [(f"s{n}", pd.Timestamp("2024-01-01") + pd.Timedelta(hours=i), float(i % 3)) for n in (1, 2, 30, 130, 400) for i in range(n)]
    series = spark.createDataFrame(pd.DataFrame(rows, columns=["station_id", "hour_ts", "x"]))
    found = seasonal_forecasts(series, ["station_id"], "x").toPandas()
    for n in (1, 2, 30, 130, 400):
        part = found[found["station_id"] == f"s{n}"]
        assert len(part[part["kind"] == "test"]) == n - int(0.8 * n) and len(part[part["kind"] == "future"]) == 24
        assert np.isfinite(part["forecast"]).all() and (part["forecast"] >= 0).all()
        assert (part["model"].iloc[0] == "short") == (not long_enough(int(0.8 * n)))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_errors_stay_within_bounds(spark, folder):
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), folder)
    found = forecasting.seasonal_arrival_forecast_job(spark, tables_dir).toPandas()
    assert not found.duplicated(["scope", "station_id", "kind", "step"]).any()
    assert np.isfinite(found["forecast"]).all() and (found["forecast"] >= 0).all()
    series = {("station", k): v.sort_values("hour_ts")["n_sessions"].to_numpy(float)
              for k, v in forecasting.hourly_demand_by_station_job(spark, tables_dir).toPandas().groupby("station_id")}
    series["network", ""] = forecasting.hourly_network_demand_job(spark, tables_dir).toPandas().sort_values("hour_ts")["session_count"].to_numpy(float)
    tests = {k: v.sort_values("step")["forecast"].to_numpy() for k, v in found[found["kind"] == "test"].groupby(["scope", "station_id"])}
    for key, levels in series.items():
        known = int(0.8 * len(levels))
        past, ahead = levels[:known], levels[known:]
        if len(levels) < 100 and key[0] == "station":
            continue
        mean = rmse(ahead, np.full(len(ahead), past.mean()))
        bound = 2 * mean if key[0] == "station" else max(mean, rmse(ahead, np.resize(past[-24:], len(ahead))))
        assert rmse(ahead, tests[key]) <= bound + 1e-9, (key, rmse(ahead, tests[key]), bound)
