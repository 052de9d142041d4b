"""Ordered splits, expanding backtest folds and session lookback windows.

Splits never shuffle rows in time: the first floor(0.8 n) positions of a
series train and the rest test. Session-level lookback windows are built per
station *and day* with the last rows of earlier days carried in, so one busy
station never forces its whole history through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from evcharge.functions.timecols import US_PER_DAY, hour_of_day, minutes_between, utc_date, weekday
from evcharge.operators.demand import with_positions


def ordered_split(series: DataFrame, keys: list[str], train: float = 0.8, fit: float = 0.9) -> DataFrame:
    """Role per row of a dense series: 'train', 'validation' (last 10 % of train) or 'test'."""
    pos = with_positions(series, keys)
    n_train = F.floor(F.col("n") * train)
    n_fit = F.floor(n_train * fit)
    role = (
        F.when(F.col("position") < n_fit, F.lit("train"))
        .when(F.col("position") < n_train, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return pos.select(*keys, "hour_ts", "position", role.alias("role"))


def expanding_folds(series: DataFrame, keys: list[str] | None = None, k: int = 3) -> DataFrame:
    """k expanding-window folds: fold i tests s rows from n - (k - i) s and trains on all before.

    s = floor(n / (k + 1)). Rows after a fold's test block are absent from it.
    """
    keys = keys or []
    pos = with_positions(series, keys)
    s = F.floor(F.col("n") / (k + 1))
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("n") - (F.lit(k) - F.col("fold")) * s
    role = (
        F.when(F.col("position") < start, F.lit("train"))
        .when(F.col("position") < start + s, F.lit("test"))
    )
    return folds.select(*keys, F.col("fold").cast("int").alias("fold"), "hour_ts", "position",
                        role.alias("role")).filter(F.col("role").isNotNull())


def session_lookback_windows(sessions: DataFrame, steps: int = 10) -> DataFrame:
    """Each session paired with the features of the ``steps`` sessions before it at its station.

    Features per session: [hour, day of month, weekday, stay minutes] of the
    connection. Order within a station: connection time, session id, kWh,
    disconnect time. Position i >= steps yields one sample whose window is
    positions i - steps .. i - 1.

    Work is split by (station, UTC day). Global positions come from per-day
    counts and a running sum over days; the last ``steps`` rows of each day are
    copied to the day whose first position they precede, so every window sees
    exactly its predecessors while no task holds more than a day of one station.
    """
    ts = F.col("connection_time")
    rows = sessions.filter(
        F.col("station_id").isNotNull() & ts.isNotNull() & F.col("disconnect_time").isNotNull()
        & F.col("kwh_delivered").isNotNull() & ~F.isnan("kwh_delivered")
    ).select(
        "station_id", "session_id", "connection_time", "disconnect_time", "kwh_delivered",
        F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("long").alias("day"),
        F.array(hour_of_day(ts).cast("double"), F.dayofmonth(utc_date(ts)).cast("double"),
                weekday(ts).cast("double"), minutes_between(ts, F.col("disconnect_time"))).alias("features"),
    )
    order = ["connection_time", "session_id", "kwh_delivered", "disconnect_time"]
    per_day = rows.groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("cnt"))
    wd = Window.partitionBy("station_id").orderBy("day")
    starts = per_day.withColumn("start", F.coalesce(F.sum("cnt").over(wd.rowsBetween(Window.unboundedPreceding, -1)),
                                                    F.lit(0)).cast("long"))
    local = Window.partitionBy("station_id", "day").orderBy(*order)
    placed = rows.join(starts, ["station_id", "day"]).withColumn(
        "position", F.col("start") + F.row_number().over(local) - 1
    )
    # Rows among the last `steps` of their day may precede the start of a later day.
    tails = placed.filter(F.col("position") >= F.col("start") + F.col("cnt") - steps).select(
        "station_id", "position", "features",
        F.explode(F.sequence(F.col("position") + 1, F.col("position") + steps)).alias("target_start"),
    )
    context = tails.join(
        starts.select("station_id", F.col("day").alias("ctx_day"), F.col("start").alias("target_start")),
        ["station_id", "target_start"],
    ).select("station_id", F.col("ctx_day").alias("day"), "position", "features",
             F.lit(None).cast("string").alias("session_id"), F.lit(None).cast("double").alias("kwh_delivered"),
             F.lit(False).alias("own"))
    own = placed.select("station_id", "day", "position", "features", "session_id", "kwh_delivered",
                        F.lit(True).alias("own"))
    wp = Window.partitionBy("station_id", "day").orderBy("position").rowsBetween(-steps, -1)
    windows = own.unionByName(context).withColumn("window", F.collect_list("features").over(wp))
    return windows.filter(F.col("own") & (F.col("position") >= steps)).select(
        "station_id", "position", "session_id", "window", F.col("kwh_delivered").alias("target")
    )
