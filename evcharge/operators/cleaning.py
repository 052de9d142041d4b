"""Session cleaning profiles and derived durations.

Each profile keeps the rows one consumer needs:

* ``dashboard``: both times present; done time filled from disconnect.
* ``congestion``: both times and positive, non-NaN energy.
* ``forecast``: exact repeats removed, ``congestion`` rules, then energy at or
  above the 0.99 quantile trimmed.

In Spark ``NaN > 0`` is true, so every energy test also excludes NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evcharge.functions.timecols import hour_floor, hours_between, weekday
from evcharge.operators.quantiles import exact_quantile


def positive_energy(col: str = "kwh_delivered") -> Column:
    """kWh present, not NaN and above zero."""
    return F.col(col).isNotNull() & ~F.isnan(col) & (F.col(col) > 0)


def stay_hours(clipped: bool = True) -> Column:
    """Hours between connection and disconnect, clipped at 0 unless ``clipped`` is False."""
    h = hours_between(F.col("connection_time"), F.col("disconnect_time"))
    return F.greatest(h, F.lit(0.0)) if clipped else h


def idle_hours() -> Column:
    """Hours plugged in after charging ended: max(0, disconnect - coalesce(done, disconnect))."""
    done = F.coalesce(F.col("done_charging_time"), F.col("disconnect_time"))
    return F.greatest(hours_between(done, F.col("disconnect_time")), F.lit(0.0))


def usable_sessions(sessions: DataFrame, require_station: bool = False) -> DataFrame:
    """Rows with both times and positive energy; repeats kept."""
    cond = F.col("connection_time").isNotNull() & F.col("disconnect_time").isNotNull() & positive_energy()
    if require_station:
        cond = cond & F.col("station_id").isNotNull()
    return sessions.filter(cond)


def clean_sessions_congestion(sessions: DataFrame) -> DataFrame:
    """Sessions fit for congestion modelling, with clipped stay and idle hours."""
    return usable_sessions(sessions).select(
        "session_id", "station_id", "connection_time", "disconnect_time", "kwh_delivered",
        stay_hours().alias("stay_hours"),
        idle_hours().alias("idle_hours"),
        hour_floor(F.col("connection_time")).alias("hour_ts"),
        weekday(F.col("connection_time")).alias("weekday"),
    )


def clean_sessions_dashboard(sessions: DataFrame) -> DataFrame:
    """Dashboard view: both times present, done time filled, unclipped durations and mean power."""
    done = F.coalesce(F.col("done_charging_time"), F.col("disconnect_time"))
    charging = hours_between(F.col("connection_time"), done)
    kwh = F.col("kwh_delivered")
    power = F.when(kwh.isNull() | F.isnan(kwh), F.lit(None).cast("double")).otherwise(
        kwh / F.greatest(charging, F.lit(0.01))
    )
    return sessions.filter(F.col("connection_time").isNotNull() & F.col("disconnect_time").isNotNull()).select(
        "session_id", "station_id", "connection_time", "disconnect_time",
        done.alias("done_time"), "kwh_delivered",
        stay_hours(clipped=False).alias("stay_hours"),
        charging.alias("charging_hours"),
        power.alias("avg_power_kw"),
    )


def dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """One row per distinct row: null equals null and NaN equals NaN, text compares exactly."""
    return sessions.dropDuplicates()


FORECAST_COLUMNS = [
    "session_id", "station_id", "connection_time", "disconnect_time",
    "done_charging_time", "kwh_delivered",
]


def _forecast_base(sessions: DataFrame) -> DataFrame:
    return usable_sessions(dedupe_sessions(sessions)).select(*FORECAST_COLUMNS)


def clean_sessions_forecast(sessions: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Sessions fit for demand forecasting.

    Exact repeats are removed, required fields must be present with positive
    energy, then rows at or above the exact ``quantile`` of energy (linear
    interpolation between order statistics) are dropped. The quantile is a
    scalar subquery, so the threshold is computed once and never collected.
    Constant energy keeps no rows.
    """
    base = _forecast_base(sessions)
    q = exact_quantile(base, "kwh_delivered", quantile)
    return base.filter(F.col("kwh_delivered") < q).select(
        *FORECAST_COLUMNS, stay_hours().alias("stay_hours"), idle_hours().alias("idle_hours")
    )


def approx_trim_energy_outliers(sessions: DataFrame, quantile: float = 0.99, accuracy: int = 100_000) -> DataFrame:
    """As ``clean_sessions_forecast`` with an approximate quantile for very large tables.

    ``percentile_approx`` keeps a bounded sketch per partition, so its memory
    does not grow with the table; the rank error is at most 1 / ``accuracy``.
    The threshold is reported as ``t_kwh``.
    """
    base = _forecast_base(sessions)
    t = base.select(F.percentile_approx("kwh_delivered", quantile, accuracy).cast("double")).scalar()
    return base.filter(F.col("kwh_delivered") < t).select(
        *FORECAST_COLUMNS, stay_hours().alias("stay_hours"), idle_hours().alias("idle_hours"), t.alias("t_kwh")
    )
