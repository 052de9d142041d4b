"""Seasonal ARIMA forecasts per series, with the order chosen for each series.

Orders are (p, 0, q)(P, D, Q) with a daily season. Every order is one regression
of the series, or of its differences to the day before, on its own lags and on
the lags of its innovations, which a long autoregression supplies
(Hannan-Rissanen). All regressions of a series are solved from one table of
products, and their criteria are comparable because they explain the same hours.
Seasonal terms are added to the others, not multiplied with them.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evcharge.session import ship_package

LONG_LAGS = 50
MIN_SCORED = 48


@dataclass(frozen=True)
class Order:
    """Lags (p, q) and whether the season enters as a lag (P), a difference (D) or a lagged innovation (Q)."""

    p: int
    q: int
    seasonal_p: int
    seasonal_d: int
    seasonal_q: int

    def name(self, period: int) -> str:
        return f"({self.p},0,{self.q})({self.seasonal_p},{self.seasonal_d},{self.seasonal_q}){period}"

    def lags(self, period: int) -> tuple[list[int], list[int]]:
        """Lags of the series and of its innovations."""
        return ([*range(1, self.p + 1)] + [period] * self.seasonal_p, [*range(1, self.q + 1)] + [period] * self.seasonal_q)


def lagged(x: np.ndarray, lags: list[int], start: int) -> np.ndarray:
    """Columns x[t - lag] for t from ``start`` on."""
    return np.column_stack([x[start - lag:len(x) - lag] for lag in lags]) if lags else np.empty((len(x) - start, 0))


def innovations(z: np.ndarray) -> np.ndarray:
    """What a long autoregression with a constant leaves unexplained; zero for the first hours."""
    m = min(LONG_LAGS, len(z) // 4)
    x = np.column_stack((lagged(z, list(range(1, m + 1)), m), np.ones(len(z) - m)))
    coef, *_ = np.linalg.lstsq(x, z[m:], rcond=None)
    return np.concatenate((np.zeros(m), z[m:] - x @ coef))


class SeasonalSeries:
    """One hourly series prepared for fitting any order."""

    def __init__(self, levels: np.ndarray, period: int = 24):
        self.levels, self.period = levels, period
        self.z = {d: levels[period:] - levels[:-period] if d else levels for d in (0, 1)}
        self.e = {d: innovations(z) for d, z in self.z.items()}
        self.columns = [("z", lag) for lag in (1, 2, 3, period)] + [("e", lag) for lag in (1, 2, 3, period)] + [("one", 0)]
        self.products, self.scored = {}, 0
        for d in (0, 1):
            # The same hours for both: those whose lags and innovations exist after differencing.
            start = period * 2 + min(LONG_LAGS, len(self.z[1]) // 4) - d * period
            z, e = self.z[d], self.e[d]
            x = np.column_stack((lagged(z, [1, 2, 3, period], start), lagged(e, [1, 2, 3, period], start), np.ones(len(z) - start), z[start:]))
            self.products[d], self.scored = x.T @ x, len(x)

    def fit(self, order: Order) -> tuple[np.ndarray, float]:
        """(coefficients in the order of lags, then the constant; information criterion)."""
        ar, ma = order.lags(self.period)
        wanted = [("z", lag) for lag in ar] + [("e", lag) for lag in ma] + ([] if order.seasonal_d else [("one", 0)])
        at = [self.columns.index(c) for c in wanted]
        g = self.products[order.seasonal_d]
        coef = np.linalg.lstsq(g[np.ix_(at, at)], g[at, -1], rcond=None)[0] if at else np.zeros(0)
        left = max(g[-1, -1] - coef @ g[at, -1], 1e-9)
        return coef, self.scored * np.log(left / self.scored) + 2 * (len(at) + 1)

    def settles(self, order: Order, coef: np.ndarray) -> bool:
        """True when forecasts die down instead of growing: all roots of the lags lie inside the unit circle."""
        ar, _ = order.lags(self.period)
        if not ar:
            return True
        polynomial = np.zeros(max(ar) + 1)
        polynomial[0] = 1
        polynomial[ar] = -coef[:len(ar)]
        return bool(np.abs(np.roots(polynomial)).max(initial=0) < 0.999)

    def best_order(self) -> Order:
        """The order with the least information criterion among those whose forecasts settle."""
        orders = [Order(*o) for o in itertools.product(range(4), range(4), range(2), range(2), range(2))]
        for order in sorted(orders, key=lambda o: self.fit(o)[1]):
            if self.settles(order, self.fit(order)[0]):
                return order
        return Order(0, 0, 0, 0, 0)

    def forecast(self, order: Order, steps: int) -> np.ndarray:
        """The next ``steps`` levels, at least 0: seasonal differences are undone day by day."""
        coef, _ = self.fit(order)
        if not self.settles(order, coef):
            order, coef = Order(0, 0, 0, 0, 0), np.array([self.levels.mean()])
        ar, ma = order.lags(self.period)
        constant = 0.0 if order.seasonal_d else coef[-1]
        back = self.period
        z = np.concatenate((self.z[order.seasonal_d][-back:], np.zeros(steps)))
        e = np.concatenate((self.e[order.seasonal_d][-back:], np.zeros(steps)))
        weights = coef[:len(ar) + len(ma)]
        for t in range(back, back + steps):
            z[t] = constant + weights @ np.concatenate((z[[t - lag for lag in ar]], e[[t - lag for lag in ma]]))
        levels = z[back:]
        if order.seasonal_d:
            levels = np.concatenate((self.levels[-back:], levels))
            for t in range(back, back + steps):
                levels[t] += levels[t - back]
            levels = levels[back:]
        return np.maximum(levels, 0)


def long_enough(hours: int, period: int = 24) -> bool:
    """Whether a series leaves enough hours to compare orders on."""
    return hours - 2 * period - min(LONG_LAGS, (hours - period) // 4) >= MIN_SCORED


def seasonal_forecasts(series: DataFrame, keys: list[str], value: str, train: float = 0.8, horizon: int = 24, period: int = 24) -> DataFrame:
    """(*keys, kind, step, hour_ts, forecast, model): forecasts of every series (*keys, hour_ts, value).

    The order is chosen on the first floor(train * n) hours and forecasts the
    remaining ones (kind 'test'); refitted on all n hours it forecasts the next
    ``horizon`` (kind 'future'). A series too short to compare orders gets the
    mean of the hours known so far, 0 if there are none, and model 'short'. A
    series has one row per hour, so its size depends on the time span alone.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in series.schema.fields if f.name in keys)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour_ts")
        levels, hours = rows[value].to_numpy(float), rows["hour_ts"].to_numpy()
        known = int(np.floor(train * len(levels)))
        order, name = None, "short"
        if long_enough(known, period):
            start = SeasonalSeries(levels[:known], period)
            order = start.best_order()
            name = order.name(period)
        parts = []
        for kind, past, steps in (("test", levels[:known], len(levels) - known), ("future", levels, horizon)):
            if order is None:
                ahead = np.full(steps, max(past.mean(), 0) if len(past) else 0.0)
            else:
                ahead = (start if kind == "test" else SeasonalSeries(past, period)).forecast(order, steps)
            when = hours[known:] if kind == "test" else hours[-1] + np.arange(1, steps + 1) * np.timedelta64(1, "h")
            parts.append(pd.DataFrame({"kind": kind, "step": np.arange(1, steps + 1), "hour_ts": when, "forecast": ahead, "model": name}))
        found = pd.concat(parts)
        for key in keys:
            found[key] = rows[key].iloc[0]
        return found

    ship_package(series.sparkSession)
    return series.select(*keys, "hour_ts", value).groupBy(*keys).applyInPandas(fit, f"{schema}, kind string, step int, hour_ts timestamp, forecast double, model string")
