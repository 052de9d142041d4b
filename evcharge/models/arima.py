"""Per-series autoregressive forecasts fitted in parallel, one series per group.

A series here is one key's dense hourly history, so its length is bounded by
the time span (8,760 rows a year), however many sessions it summarises.
Spark shuffles each series to one Python worker with ``applyInPandas`` and
fits it there with NumPy least squares; thousands of series fit in parallel.

The arrival model is ARIMA(p, 1, 0) without a constant, fitted by conditional
least squares on the differenced counts (the Gaussian likelihood's solution
up to start-up terms). The order search compares seasonal ARIMA candidates by
AIC from Hannan-Rissanen regressions on one shared sample per series.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evcharge.session import ship_package

FORECAST_SCHEMA = "kind string, step int, hour_ts timestamp, forecast double"


def fit_ar(diffs: np.ndarray, p: int) -> np.ndarray:
    """AR(p) coefficients of a differenced series by least squares (no constant)."""
    if len(diffs) <= p:
        return np.zeros(p)
    x = np.column_stack([diffs[p - i - 1: len(diffs) - i - 1] for i in range(p)])
    coef, *_ = np.linalg.lstsq(x, diffs[p:], rcond=None)
    return coef


def forecast_ar_levels(levels: np.ndarray, coef: np.ndarray, steps: int) -> np.ndarray:
    """Recursive forecast of ``steps`` levels from an ARIMA(p, 1, 0) fitted on differences."""
    p = len(coef)
    d = list(np.diff(levels)[-p:]) if p else []
    d = [0.0] * (p - len(d)) + d
    level = float(levels[-1])
    out = np.empty(steps)
    for s in range(steps):
        nxt = float(np.dot(coef, d[::-1][:p])) if p else 0.0
        d.append(nxt)
        level += nxt
        out[s] = level
    return out


def fit_ar_mean(levels: np.ndarray, p: int) -> tuple[np.ndarray, float]:
    """AR(p) with a constant on levels (no differencing), by least squares."""
    if len(levels) <= p + 1:
        return np.zeros(p), float(np.mean(levels)) if len(levels) else 0.0
    x = np.column_stack([levels[p - i - 1: len(levels) - i - 1] for i in range(p)] + [np.ones(len(levels) - p)])
    coef, *_ = np.linalg.lstsq(x, levels[p:], rcond=None)
    return coef[:-1], float(coef[-1])


def forecast_ar_mean(levels: np.ndarray, coef: np.ndarray, const: float, steps: int) -> np.ndarray:
    """Recursive forecast of an AR(p) with constant on levels."""
    p = len(coef)
    hist = list(levels[-p:]) if p else []
    hist = [float(np.mean(levels))] * (p - len(hist)) + hist
    out = np.empty(steps)
    for s in range(steps):
        nxt = const + (float(np.dot(coef, hist[::-1][:p])) if p else 0.0)
        hist.append(nxt)
        out[s] = nxt
    return out


def forecast_series(levels: np.ndarray, order: int, steps: int, differenced: bool) -> np.ndarray:
    """Forecast ``steps`` levels with ARIMA(order, 1, 0) or, if not ``differenced``, AR(order) with mean."""
    if differenced:
        return forecast_ar_levels(levels, fit_ar(np.diff(levels), order), steps)
    coef, const = fit_ar_mean(levels, order)
    return forecast_ar_mean(levels, coef, const, steps)


def choose_differencing(levels: np.ndarray, order: int, holdout: float = 0.1) -> bool:
    """True when differencing forecasts the last ``holdout`` of ``levels`` at least as well as a mean-reverting AR.

    Both candidates are fitted on the earlier part and forecast the held-out
    tail in one multi-step run, as they will be used.
    """
    n = len(levels)
    cut = int(np.floor(n * (1.0 - holdout)))
    if cut <= 2 * order + 2 or n - cut < 1:
        return True
    head, tail = levels[:cut], levels[cut:]
    errs = {}
    for diff in (True, False):
        fc = np.clip(forecast_series(head, order, n - cut, diff), 0.0, None)
        errs[diff] = float(np.mean((tail - fc) ** 2))
    return errs[True] <= errs[False]


def arima_forecasts(series: DataFrame, keys: list[str], value: str, order: int = 5, train: float = 0.8,
                    horizon: int = 24, min_hours: int = 20) -> DataFrame:
    """Test-span and future forecasts per series from an autoregression of order ``order``.

    The default model is ARIMA(order, 1, 0). Sparse count series rarely have a
    unit root, so each series also tries an AR(order) with a mean on its
    levels and keeps the one that forecasts the last tenth of its training
    hours better. Fit on the first floor(train * n) hours and forecast the
    remaining test hours; refit on all n and forecast ``horizon`` hours after
    the last one. Forecasts are clipped at 0; series shorter than
    ``min_hours`` are skipped.
    """
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + list(T._parse_datatype_string(FORECAST_SCHEMA).fields))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_ts")
        n = len(pdf)
        if n < min_hours:
            return pd.DataFrame(columns=schema.fieldNames())
        y = pdf[value].to_numpy(dtype=float)
        hours = pd.to_datetime(pdf["hour_ts"]).reset_index(drop=True)
        n_train = int(np.floor(train * n))
        differenced = choose_differencing(y[:n_train], order)
        rows = []
        test_steps = n - n_train
        if test_steps > 0 and n_train > order + 1:
            fc = np.clip(forecast_series(y[:n_train], order, test_steps, differenced), 0.0, None)
            rows += [("test", s + 1, hours[n_train + s], fc[s]) for s in range(test_steps)]
        fc = np.clip(forecast_series(y, order, horizon, differenced), 0.0, None)
        last = hours[n - 1]
        rows += [("future", s + 1, last + pd.Timedelta(hours=s + 1), fc[s]) for s in range(horizon)]
        out = pd.DataFrame(rows, columns=["kind", "step", "hour_ts", "forecast"])
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[schema.fieldNames()]

    ship_package(series.sparkSession)
    cols = [*keys, "hour_ts", value]
    grouping = keys if keys else [F.lit(0).alias("_series")]
    return series.select(*cols).groupBy(*grouping).applyInPandas(fit, schema)


def _lagged(x: np.ndarray, lags: list[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - lag: len(x) - lag] for lag in lags]) if lags else np.empty((len(x) - start, 0))


def select_order(y: np.ndarray, period: int = 24, max_p: int = 3, max_q: int = 3, long_ar: int = 30) -> dict | None:
    """Best seasonal ARIMA(p, 1, q)(P, D, Q)_period by AIC with Hannan-Rissanen regressions.

    Differencing is fixed first (D = 1 when seasonal differencing lowers the
    variance of the differenced series), so every candidate is scored on the
    same sample. Innovations come from a long autoregression; each candidate is
    then one least-squares regression on lagged values and lagged innovations.
    None when under ten values are left to score.
    """
    z = np.diff(y)
    seasonal_d = int(len(z) > 3 * period and np.var(z[period:] - z[:-period]) < np.var(z))
    if seasonal_d:
        z = z[period:] - z[:-period]
    m = min(long_ar, max(1, len(z) // 4))
    coef = fit_ar(z, m)
    eps = np.zeros_like(z)
    if len(z) > m:
        eps[m:] = z[m:] - _lagged(z, list(range(1, m + 1)), m) @ coef
    start = m + period + max(max_p, max_q)
    best = None
    if len(z) - start < 10:
        return None
    target = z[start:]
    n_obs = len(target)
    tried = 0
    for p, q, sp, sq in itertools.product(range(max_p + 1), range(max_q + 1), range(2), range(2)):
        ar_lags = list(range(1, p + 1)) + ([period] if sp else [])
        ma_lags = list(range(1, q + 1)) + ([period] if sq else [])
        x = np.hstack([_lagged(z, ar_lags, start), _lagged(eps, ma_lags, start)])
        if x.shape[1]:
            beta, *_ = np.linalg.lstsq(x, target, rcond=None)
            resid = target - x @ beta
        else:
            resid = target
        sse = float(resid @ resid)
        k = x.shape[1] + 1
        aic = n_obs * np.log(max(sse, 1e-12) / n_obs) + 2 * k
        tried += 1
        if best is None or aic < best["aic"] - 1e-12:
            best = {"p": p, "d": 1, "q": q, "seasonal_p": sp, "seasonal_d": seasonal_d, "seasonal_q": sq,
                    "aic": float(aic)}
    best.update(n_obs=n_obs, n_candidates=tried)
    return best


def select_seasonal_orders(series: DataFrame, keys: list[str], value: str, period: int = 24,
                           min_hours: int = 100) -> DataFrame:
    """One row per series with the AIC-best seasonal ARIMA order.

    A series too short to compare orders has a null order and n_candidates 0.
    """
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField(c, T.IntegerType()) for c in ("p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q",
                                                     "period")] + [
        T.StructField("aic", T.DoubleType()), T.StructField("n_obs", T.IntegerType()),
        T.StructField("n_candidates", T.IntegerType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour_ts")
        best = select_order(pdf[value].to_numpy(dtype=float), period) if len(pdf) >= min_hours else None
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(best or {"n_obs": len(pdf), "n_candidates": 0}, period=period)
        return pd.DataFrame([row], columns=schema.fieldNames(), dtype=object)

    ship_package(series.sparkSession)
    cols = [*keys, "hour_ts", value]
    grouping = keys if keys else [F.lit(0).alias("_series")]
    return series.select(*cols).groupBy(*grouping).applyInPandas(fit, schema)
