"""Congestion prediction from weekly profiles and estimated capacity.

For a target hour each station's expected occupancy comes from its weekly
profile (with weekday and default fallbacks), is rounded to whole sessions,
capped by capacity and turned into free chargers, a percentage, a level and a
queue wait. The six-hour outlook reads the profile at the next hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from evcharge.functions.rounding import round_half_even
from evcharge.functions.scoring import arrival_probability as _arrival_probability
from evcharge.functions.scoring import congestion_level, queue_wait
from evcharge.functions.timecols import add_hours, cyclical, hour_label, hour_of_day, utc_date, weekday
from evcharge.operators.occupancy import lookup_cell, lookup_expected, profile_lookup
from evcharge.operators.quantiles import exact_quantile


def _station_targets(capacity: DataFrame, profile: DataFrame, target: Column) -> DataFrame:
    """Capacity rows with the target time and the station's profile lookup row attached."""
    return capacity.select("station_id", "capacity", "live_capacity", target.alias("target_time")).join(
        profile_lookup(profile), "station_id", "left")


def _outlook_values(hours: int) -> Column:
    """Per offset k: the profile cell at target + k hours, else the target-hour expectation."""
    expected, _ = lookup_expected(hour_of_day(F.col("target_time")), weekday(F.col("target_time")))

    def at(k):
        slot = add_hours(F.col("target_time"), k)
        return F.coalesce(lookup_cell(hour_of_day(slot), weekday(slot)), expected)

    return F.array(*[at(k) for k in range(hours)])


def _pct(value: Column) -> Column:
    return F.floor(F.least(F.lit(100.0), value / F.col("capacity") * 100.0)).cast("int")


def station_outlook(capacity: DataFrame, profile: DataFrame, target: Column, hours: int = 6) -> DataFrame:
    """One row per (station, offset 0..hours-1): profile value or the target-hour expectation.

    pct = floor(min(100, value / capacity * 100)); values are not rounded to
    whole sessions. The offsets are read from the station's lookup row and
    then exploded, so the profile is joined once.
    """
    rows = _station_targets(capacity, profile, target).select(
        "station_id", "capacity", "live_capacity", "target_time",
        F.posexplode(_outlook_values(hours)).alias("offset", "value"))
    return rows.select(
        "station_id", F.col("offset").cast("int").alias("offset"),
        add_hours(F.col("target_time"), F.col("offset")).alias("slot_time"),
        "value", _pct(F.col("value")).alias("pct"), "capacity", "live_capacity")


def predict_congestion(capacity: DataFrame, profile: DataFrame, target: Column, outlook_hours: int = 6,
                       wait_minutes_per_session: int = 12) -> DataFrame:
    """Next-hour occupancy, free chargers, level, queue wait and outlook per station.

    Everything comes from one join of capacity with the per-station profile
    lookup row; no shuffle beyond building the profile and the capacity.
    """
    return predicted_congestion(_station_targets(capacity, profile, target), outlook_hours, wait_minutes_per_session).select(
        "station_id", "target_time", "expected_sessions", "capacity", "occupied", "available", "congestion_pct",
        "level", "wait_minutes", "outlook")


def request_congestion(requests: DataFrame, capacity: DataFrame, profile: DataFrame, unknown_capacity: int = 2) -> DataFrame:
    """As predict_congestion, for each request's own station and time; unknown stations have ``unknown_capacity``."""
    asked = requests.select("request_id", "station_id", F.coalesce("arrival_time", "requested_at").alias("target_time"))
    rows = asked.join(capacity.select("station_id", "capacity"), "station_id", "left").join(
        profile_lookup(profile), "station_id", "left").fillna({"capacity": unknown_capacity})
    return predicted_congestion(rows)


def predicted_congestion(rows: DataFrame, outlook_hours: int = 6, wait_minutes_per_session: int = 12) -> DataFrame:
    """Add the prediction to rows of (capacity, target_time) with the station's profile lookup columns."""
    expected, _ = lookup_expected(hour_of_day(F.col("target_time")), weekday(F.col("target_time")))
    occupied = F.least(round_half_even(F.col("expected_sessions"), 0), F.col("capacity")).cast("int")
    return rows.withColumns({
        "expected_sessions": expected, "capacity": F.col("capacity").cast("int"),
        "outlook": F.transform(_outlook_values(outlook_hours), _pct),
    }).drop("cells", "day_means").withColumn("occupied", occupied).withColumn(
        "available", (F.col("capacity") - F.col("occupied")).cast("int")).withColumn(
        "congestion_pct", F.floor(F.col("occupied") / F.col("capacity") * 100.0).cast("int")).withColumns({
        "level": congestion_level(F.col("congestion_pct")),
        "wait_minutes": queue_wait(F.col("occupied"), F.col("available"), wait_minutes_per_session).cast("int")})


def network_outlook(outlook_rows: DataFrame, as_of: Column) -> DataFrame:
    """Capacity-weighted network outlook per offset, weights = live capacity.

    congestion_pct = floor(sum(pct * w) / max(1, sum(w * 100)) * 100), with a
    12-hour clock label of as_of + offset hours.
    """
    agg = outlook_rows.groupBy("offset").agg(
        F.sum(F.col("pct") * F.col("live_capacity")).alias("s"),
        F.sum(F.col("live_capacity") * 100).alias("c"),
    )
    pct = F.floor(F.col("s") / F.greatest(F.lit(1), F.col("c")) * 100.0).cast("int")
    return agg.select(
        F.col("offset").cast("int").alias("offset"),
        hour_label(add_hours(as_of, F.col("offset"))).alias("label"),
        pct.alias("congestion_pct"),
    )


def arrival_probability(stations: DataFrame, profile: DataFrame, seconds: float = 10.0) -> DataFrame:
    """Chance of an arrival within a tick for every station and hour of week.

    The rate is the profile's mean sessions of the cell (1.0 when absent). The
    168 cells are generated per station with ``explode``, not a cross join.
    """
    cells = stations.select("station_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("cell")).select(
        "station_id", F.pmod("cell", F.lit(24)).cast("int").alias("hour"),
        F.floor(F.col("cell") / 24).cast("int").alias("weekday"),
    )
    rate = F.coalesce(F.col("avg_sessions"), F.lit(1.0))
    return cells.join(profile.select("station_id", "hour", "weekday", "avg_sessions"),
                      ["station_id", "hour", "weekday"], "left").select(
        "station_id", "hour", "weekday", rate.alias("rate"),
        _arrival_probability(rate, seconds).alias("arrival_probability"),
    )


def congestion_labels(hourly: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Label station-hours 0/1/2 by the 0.33 and 0.66 quantiles of their arrival counts.

    Exact quantiles come from a sketch-bounded bracket (see
    ``exact_quantile``); ``approximate`` uses the bounded sketch alone, with
    rank error at most 1 / ``accuracy``.
    """
    if approximate:
        qs = hourly.select(F.percentile_approx("n_sessions", [0.33, 0.66], accuracy).cast("array<double>")).scalar()
    else:
        qs = F.array(exact_quantile(hourly, "n_sessions", 0.33), exact_quantile(hourly, "n_sessions", 0.66))
    return hourly.select("station_id", "hour_ts", "n_sessions", qs.alias("qs")).select(
        "station_id", "hour_ts", "n_sessions",
        F.col("qs")[0].alias("q33"), F.col("qs")[1].alias("q66"),
    ).withColumn(
        "label",
        F.when(F.col("n_sessions") <= F.col("q33"), F.lit(0)).when(F.col("n_sessions") <= F.col("q66"), F.lit(1))
        .otherwise(F.lit(2)),
    )


CONGESTION_FEATURES = [
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos", "is_weekend",
    "avg_kwh", "avg_stay_hours", "avg_idle_hours", "lag_1", "lag_24", "roll_6",
]


def calendar_cycles(ts: Column) -> list[Column]:
    """Cyclical hour, weekday and month of ``ts`` plus the weekend flag."""
    h, d, m = hour_of_day(ts), weekday(ts), F.month(utc_date(ts))
    hs, hc = cyclical(h, 24)
    ds, dc = cyclical(d, 7)
    ms, mc = cyclical(m - 1, 12)
    return [hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("dow_sin"), dc.alias("dow_cos"),
            ms.alias("month_sin"), mc.alias("month_cos"), (d >= 5).cast("int").alias("is_weekend")]


def congestion_features(hourly: DataFrame, labels: DataFrame) -> DataFrame:
    """Classifier training rows per observed station-hour.

    Lags count rows of the sparse station-hour table, not hours: lag_1 is the
    previous row, lag_24 the row 24 rows earlier and roll_6 the mean of up to
    six previous rows; 0 when no earlier row exists. The window is partitioned
    by station and holds at most one row per hour of the station's history.
    """
    w = Window.partitionBy("station_id").orderBy("hour_ts")
    n = F.col("n_sessions").cast("double")
    return hourly.join(labels.select("station_id", "hour_ts", "label"), ["station_id", "hour_ts"]).select(
        "station_id", "hour_ts", *calendar_cycles(F.col("hour_ts")),
        "avg_kwh", "avg_stay_hours", "avg_idle_hours",
        F.coalesce(F.lag(n, 1).over(w), F.lit(0.0)).alias("lag_1"),
        F.coalesce(F.lag(n, 24).over(w), F.lit(0.0)).alias("lag_24"),
        F.coalesce(F.avg(n).over(w.rowsBetween(-6, -1)), F.lit(0.0)).alias("roll_6"),
        "label",
    )


def target_features(targets: DataFrame, clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """Classifier features of each (station_id, target_time): calendar, the station's means and its counts.

    ``clean`` are the sessions fit for congestion modelling and ``hourly`` their
    station-hours. lag_1 and roll_6 are the sessions in the station's latest
    hour, lag_24 its sessions that began in the target's hour of day. A station
    without sessions takes 5 kWh, one hour's stay and no counts.
    """
    means = clean.groupBy("station_id").agg(*[F.avg(c).alias(f"avg_{n}") for c, n in (
        ("kwh_delivered", "kwh"), ("stay_hours", "stay_hours"), ("idle_hours", "idle_hours"))])
    latest = hourly.groupBy("station_id").agg(F.max_by("n_sessions", "hour_ts").cast("double").alias("lag_1"))
    by_hour = clean.groupBy("station_id", hour_of_day(F.col("connection_time")).alias("hour")).agg(F.count(F.lit(1)).cast("double").alias("lag_24"))
    found = targets.withColumn("hour", hour_of_day(F.col("target_time"))).join(means, "station_id", "left").join(
        latest, "station_id", "left").join(by_hour, ["station_id", "hour"], "left")
    return found.fillna({"avg_kwh": 5.0, "avg_stay_hours": 1.0, "avg_idle_hours": 0.0, "lag_1": 0.0, "lag_24": 0.0}).select(
        *targets.columns, *calendar_cycles(F.col("target_time")), "avg_kwh", "avg_stay_hours", "avg_idle_hours", "lag_1", "lag_24",
        F.col("lag_1").alias("roll_6"))


def changed_predictions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new prediction of every station side by side; ``changed`` when capacity, percentage or level differ."""
    shown = ["expected_sessions", "capacity", "congestion_pct", "level"]
    sides = [df.select("station_id", *[F.col(c).alias(f"{side}_{c}") for c in shown]) for side, df in (("old", old), ("new", new))]
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in shown[1:]]
    return sides[0].join(sides[1], "station_id", "full").select(
        "station_id", *[f"{side}_{c}" for c in shown for side in ("old", "new")], (~(same[0] & same[1] & same[2])).alias("changed"))


def outlook_accuracy(outlook: DataFrame, history: DataFrame) -> DataFrame:
    """Errors of outlooks against the occupancy seen later, per station and hours ahead.

    ``outlook`` has one row per station, time of issue and offset, as
    station_outlook makes them; ``history`` the sessions ``active`` at hour_ts.
    Percentages are of the outlook's own capacity.
    """
    seen = history.select("station_id", F.col("hour_ts").alias("slot_time"), "active")
    pairs = outlook.join(seen, ["station_id", "slot_time"]).select("station_id", "offset", "pct", _pct(F.col("active")).alias("observed"))
    error = F.col("pct") - F.col("observed")
    match = congestion_level(F.col("pct")) == congestion_level(F.col("observed"))
    return pairs.groupBy("station_id", "offset").agg(
        F.count(F.lit(1)).alias("n_outlooks"), F.avg("pct").alias("mean_outlook_pct"), F.avg("observed").alias("mean_observed_pct"),
        F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(match.cast("int")).alias("level_match_share"))
