"""Congestion answers from a saved model, and the energy model's backtest."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from evcharge.models import  energy
from evcharge.plans import forecasting


def test_requests_at_one_instant_equal_the_station_prediction(spark, sf001):
    from evcharge.operators import congestion as ops, occupancy
    from evcharge.plans.common import as_of_col

    sessions = spark.read.parquet(f"{sf001}/charge_sessions.parquet")
    capacity, profile = occupancy.station_capacity(sessions), occupancy.weekly_occupancy_profile(sessions)
    want = ops.predict_congestion(capacity, profile, as_of_col(hours_ahead=1)).toPandas().set_index("station_id").sort_index()
    asked = capacity.select(F.xxhash64("station_id").alias("request_id"), "station_id", as_of_col(hours_ahead=1).alias("arrival_time"), F.lit(None).cast("timestamp").alias("requested_at"))
    got = ops.request_congestion(asked, capacity, profile).toPandas().set_index("station_id").sort_index()
    assert got[want.columns].astype(str).equals(want.astype(str))


def test_backtest_beats_yesterday_and_never_looks_ahead(spark, sf001, tmp_path):
    features = forecasting.energy_features_job(spark, sf001)
    summary = str(tmp_path / "summary")
    tested = forecasting.energy_model_backtest_job(spark, sf001, summary).toPandas().sort_values(["fold", "hour_ts"])
    samples = features.count() - 168
    assert tested.groupby("fold").size().tolist() == [samples // 4] * 3
    assert np.isfinite(tested["predicted_kwh"]).all() and (tested["predicted_kwh"] >= 0).all()
    folds = tested.groupby("fold")[["rmse", "naive_rmse"]].first().mean()
    assert folds["rmse"] <= folds["naive_rmse"]
    for _, fold in tested.groupby("fold"):
        assert fold["rmse"].iloc[0] == pytest.approx(np.sqrt(((fold["actual_kwh"] - fold["predicted_kwh"]) ** 2).mean()))
    assert {r["metric"] for r in spark.read.parquet(summary).collect()} == {"rmse", "mae", "mape"}

    cut = tested[tested["fold"] == 1]["hour_ts"].iloc[100]
    later = F.col("hour_ts") >= F.lit(cut.to_pydatetime())
    changed = features.select(*[F.when(later, F.col(c) + 1000).otherwise(F.col(c)).alias(c) if c == "target" else F.col(c) for c in features.columns])
    other = energy.backtest_energy(changed).toPandas().sort_values(["fold", "hour_ts"])
    before = (tested["hour_ts"] <= cut).to_numpy()
    assert other["predicted_kwh"].to_numpy()[before] == pytest.approx(tested["predicted_kwh"].to_numpy()[before])


def test_too_few_hours_give_no_rows(spark, sf001):
    features = forecasting.energy_features_job(spark, sf001).orderBy("hour_ts").limit(171)
    assert energy.backtest_energy(features).count() == 0
