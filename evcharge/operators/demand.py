"""Hourly demand series, usage vectors and the energy feature table.

Dense series get every hour between a series' first and last observed hour.
The hours are generated per series with ``explode(sequence(...))`` and joined
back to the sparse aggregate, so filling never leaves Spark. Within a series,
positions are whole hours since its first hour, computed arithmetically; no
window is needed to number a dense series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from evcharge.functions.timecols import US_PER_HOUR, cyclical, hour_floor, hour_of_day, utc_date, weekday
from evcharge.operators.cleaning import idle_hours, stay_hours, usable_sessions

DEMAND_MEASURES = ["total_kwh", "n_sessions", "avg_stay_hours", "avg_idle_hours"]


def station_hourly_stats(sessions: DataFrame) -> DataFrame:
    """Per station and connection hour: count, mean kWh, stay and idle; empty hours absent."""
    return (
        usable_sessions(sessions, require_station=True)
        .select("station_id", hour_floor(F.col("connection_time")).alias("hour_ts"), "kwh_delivered",
                stay_hours().alias("stay"), idle_hours().alias("idle"))
        .groupBy("station_id", "hour_ts")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.avg("kwh_delivered").alias("avg_kwh"),
             F.avg("stay").alias("avg_stay_hours"), F.avg("idle").alias("avg_idle_hours"))
    )


def hourly_demand(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Sparse hourly demand per series: all of a session's energy goes to its connection hour."""
    return (
        clean.select(*keys, hour_floor(F.col("connection_time")).alias("hour_ts"), "kwh_delivered",
                     F.col("stay_hours"), F.col("idle_hours"))
        .groupBy(*keys, "hour_ts")
        .agg(F.sum("kwh_delivered").alias("total_kwh"), F.count(F.lit(1)).alias("n_sessions"),
             F.avg("stay_hours").alias("avg_stay_hours"), F.avg("idle_hours").alias("avg_idle_hours"))
    )


def fill_hours(hourly: DataFrame, keys: list[str], measures: list[str] = DEMAND_MEASURES) -> DataFrame:
    """Add every missing hour between each series' first and last hour, with 0 measures.

    A series is one small row until its hours are generated, so the series are
    dealt over all tasks first; else one task would generate them all.
    """
    span = hourly.groupBy(*keys).agg(F.min("hour_ts").alias("first"), F.max("hour_ts").alias("last"))
    if keys:
        span = span.repartition(int(hourly.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grid = span.select(*keys, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    filled = grid.join(hourly, [*keys, "hour_ts"], "left")
    return filled.select(*keys, "hour_ts", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def with_positions(series: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``position`` (hours since the series' first hour) and ``n`` (series length) to a dense series.

    The spans, one row per series, are what is sent to every task: Spark takes
    generated hours for as small as the rows they come from and would send those.
    """
    span = series.groupBy(*keys).agg(F.min("hour_ts").alias("_first"), F.count(F.lit(1)).alias("n"))
    pos = ((F.unix_micros("hour_ts") - F.unix_micros("_first")) / F.lit(US_PER_HOUR)).cast("long")
    if keys:
        out = series.join(F.broadcast(span), keys)
    else:
        first = span.select(F.struct("_first", "n")).scalar()
        out = series.withColumn("_first", first["_first"]).withColumn("n", first["n"])
    return out.withColumn("position", pos).drop("_first")


def hourly_demand_by_station(clean: DataFrame) -> DataFrame:
    """Dense hourly demand series per station from forecast-clean sessions."""
    hourly = hourly_demand(clean.filter(F.col("station_id").isNotNull()), ["station_id"])
    return fill_hours(hourly, ["station_id"]).withColumn("n_sessions", F.col("n_sessions").cast("long"))


def hourly_network_demand(clean: DataFrame) -> DataFrame:
    """Dense network-wide hourly demand (null stations included)."""
    dense = fill_hours(hourly_demand(clean, []), [])
    return dense.select("hour_ts", F.col("total_kwh").cast("double"),
                        F.col("n_sessions").cast("long").alias("session_count"),
                        F.col("avg_stay_hours").cast("double"), F.col("avg_idle_hours").cast("double"))


def station_usage_vectors(sessions: DataFrame) -> DataFrame:
    """24 arrival counts per station by UTC hour of connection, and their total.

    One aggregation with 24 conditional counts: partial counts are combined
    map-side, so the shuffle carries one row per station and partition.
    """
    usable = usable_sessions(sessions, require_station=True).select(
        "station_id", hour_of_day(F.col("connection_time")).alias("h"))
    counts = [F.count_if(F.col("h") == h).cast("long") for h in range(24)]
    return usable.groupBy("station_id").agg(F.array(*counts).alias("arrivals")).withColumn(
        "total", F.aggregate("arrivals", F.lit(0).cast("long"), lambda acc, x: acc + x)
    )


def standardize_vectors(vectors: DataFrame, col: str = "arrivals", out: str = "z") -> DataFrame:
    """Standardize each vector position across rows: (x - mean) / population sd, 0 when sd is 0.

    The 24 means and deviations are one aggregate row used as a scalar subquery.
    """
    n = 24
    stats = vectors.select(F.array(*[
        F.struct(F.avg(F.col(col)[i]).alias("m"), F.stddev_pop(F.col(col)[i]).alias("s")) for i in range(n)
    ])).scalar()
    # A scalar subquery cannot sit inside a lambda, so bind it to a column first.
    st = F.col("_stats")
    z = F.transform(
        F.col(col),
        lambda x, i: F.when(st[i]["s"] == 0, F.lit(0.0)).otherwise((x - st[i]["m"]) / st[i]["s"]),
    )
    return vectors.withColumn("_stats", stats).select("station_id", z.alias(out))


WEATHER_DEFAULTS = {"temperature_c": 20.0, "humidity_pct": 50.0, "rain_mm": 0.0}


def with_weather(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach each hour's weather; a missing hour or field takes the defaults."""
    w = weather.select("hour_ts", *WEATHER_DEFAULTS, F.lit(True).alias("weather_found"))
    joined = hourly.join(w, "hour_ts", "left")
    return joined.select(
        *hourly.columns,
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in WEATHER_DEFAULTS.items()],
        F.coalesce(F.col("weather_found"), F.lit(False)).alias("weather_found"),
    )


ENERGY_FEATURES = [
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos", "week_sin", "week_cos",
    "is_weekend", "session_count", "avg_stay_hours", "avg_idle_hours", "kwh_roll3", "kwh_roll6",
    "kwh_lag1", "kwh_lag2", "kwh_lag24", "kwh_lag168", "temperature_c", "humidity_pct", "rain_mm",
]


def energy_features(network: DataFrame, weather: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hourly energy-model features: calendar cycles, demand, trailing means, lags, weather.

    Trailing means exclude the current hour; lags are whole hours of the dense
    series; all are 0 where no earlier hour exists. The window is per series
    and a series has one row per hour, so its size is bounded by time span.
    """
    keys = keys or []
    ts = F.col("hour_ts")
    h, d, d8 = hour_of_day(ts), weekday(ts), utc_date(ts)
    hs, hc = cyclical(h, 24)
    ds, dc = cyclical(d, 7)
    ms, mc = cyclical(F.month(d8) - 1, 12)
    ws, wc = cyclical(F.weekofyear(d8), 52)
    w = Window.partitionBy(*keys).orderBy("hour_ts") if keys else Window.orderBy("hour_ts")
    kwh = F.col("total_kwh")
    base = with_weather(network, weather)
    return base.select(
        *keys, "hour_ts",
        hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("dow_sin"), dc.alias("dow_cos"),
        ms.alias("month_sin"), mc.alias("month_cos"), ws.alias("week_sin"), wc.alias("week_cos"),
        (d >= 5).cast("int").alias("is_weekend"),
        "session_count", "avg_stay_hours", "avg_idle_hours",
        F.coalesce(F.avg(kwh).over(w.rowsBetween(-3, -1)), F.lit(0.0)).alias("kwh_roll3"),
        F.coalesce(F.avg(kwh).over(w.rowsBetween(-6, -1)), F.lit(0.0)).alias("kwh_roll6"),
        *[F.coalesce(F.lag(kwh, k).over(w), F.lit(0.0)).alias(f"kwh_lag{k}") for k in (1, 2, 24, 168)],
        "temperature_c", "humidity_pct", "rain_mm",
        kwh.alias("target"),
    )
