"""Occupancy: hour slots, weekly profiles, capacity, interval lookups and snapshots.

Point-in-interval lookups (is a session plugged in at instant t?) are written
as an equi-join on the clock hour: each session is expanded to the hours it
covers and each instant to its hour, then the exact interval test runs on the
matched pairs. A bare inequality join would plan as a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evcharge.functions.scoring import congestion_level
from evcharge.functions.timecols import (
    US_PER_DAY,
    US_PER_HOUR,
    epoch_hour,
    hour_ceil,
    hour_floor,
    hour_of_day,
    minutes_between,
    weekday,
)
from evcharge.functions.rounding import round_half_even
from evcharge.operators.cleaning import usable_sessions

HOUR_SHARES = 8


def _slot_hours(start: Column, end: Column) -> Column:
    """Hour starts h with floor_hour(start) <= h < ceil_hour(end); empty when end <= start."""
    first = hour_floor(start)
    stop = hour_ceil(end)
    return F.when(
        stop > first,
        F.sequence(first, F.timestamp_micros(F.unix_micros(stop) - F.lit(US_PER_HOUR)), F.expr("INTERVAL 1 HOUR")),
    ).otherwise(F.array().cast("array<timestamp>"))


def session_hour_slots(sessions: DataFrame) -> DataFrame:
    """One row per usable session (with a station) and UTC clock hour it touches."""
    usable = usable_sessions(sessions, require_station=True)
    return (
        usable.select("session_id", "station_id",
                      F.explode(_slot_hours(F.col("connection_time"), F.col("disconnect_time"))).alias("slot_start"))
        .select("session_id", "station_id", "slot_start",
                hour_of_day(F.col("slot_start")).alias("hour"), weekday(F.col("slot_start")).alias("weekday"))
    )


def profile_weeks(sessions: DataFrame) -> Column:
    """max(1, whole days between the first and last usable connection / 7), as a scalar subquery."""
    usable = usable_sessions(sessions)
    span = F.max(F.unix_micros("connection_time")) - F.min(F.unix_micros("connection_time"))
    days = F.floor(span / F.lit(US_PER_DAY))
    return usable.select(F.greatest(F.lit(1.0), days / F.lit(7.0)).alias("weeks")).scalar()


def weekly_occupancy_profile(sessions: DataFrame) -> DataFrame:
    """Mean sessions occupying each (station, hour, weekday) per week, 2 dp half-to-even.

    Slots are aggregated map-side before the shuffle, so at most 168 rows per
    station and partition cross the network.
    """
    weeks = profile_weeks(sessions)
    return (
        session_hour_slots(sessions)
        .groupBy("station_id", "hour", "weekday")
        .agg(F.count(F.lit(1)).alias("total_slots"))
        .withColumn("avg_sessions", round_half_even(F.col("total_slots") / weeks, 2))
    )


def station_capacity(sessions: DataFrame, live_cap: int = 10) -> DataFrame:
    """Estimated chargers per station: max(2, floor(sessions / days of data)).

    ``days`` counts distinct UTC connection dates over all usable sessions,
    null stations included. ``live_capacity`` is capped at ``live_cap``.
    """
    usable = usable_sessions(sessions)
    days = usable.select(
        F.greatest(F.count_distinct(F.floor(F.unix_micros("connection_time") / F.lit(US_PER_DAY))), F.lit(1))
    ).scalar()
    cap = F.greatest(F.lit(2), F.floor(F.col("sessions") / days)).cast("int")
    return (
        usable.filter(F.col("station_id").isNotNull())
        .groupBy("station_id").agg(F.count(F.lit(1)).alias("sessions"))
        .withColumn("capacity", cap)
        .withColumn("live_capacity", F.least(F.col("capacity"), F.lit(live_cap)).cast("int"))
    )


def capacity_from_concurrency(sessions: DataFrame) -> DataFrame:
    """Chargers per station from the most sessions plugged in at once: (station_id, peak_sessions, peak_time, capacity).

    Copies and corrected rows of a session count once, as the union of their
    stays; a vehicle that leaves as another arrives does not overlap it. A
    station whose rows all end at or before their start has a peak of 0.
    Starts and ends are swept hour by hour, each hour beginning with the count
    carried into it, so one busy station is spread over many tasks.
    """
    rows = sessions.filter(F.col("station_id").isNotNull() & F.col("connection_time").isNotNull() & F.col("disconnect_time").isNotNull())
    stays = rows.filter("disconnect_time > connection_time").select("station_id", "session_id", "connection_time", "disconnect_time").distinct()
    own = Window.partitionBy("station_id", "session_id").orderBy("connection_time", "disconnect_time")
    until = F.max("disconnect_time").over(own.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("connection_time") > until).cast("int"), F.lit(1))
    merged = (stays.withColumn("apart", apart).withColumn("part", F.sum("apart").over(own))
              .groupBy("station_id", "session_id", "part")
              .agg(F.min("connection_time").alias("since"), F.max("disconnect_time").alias("until")))
    events = merged.select("station_id", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("e")).select("station_id", "e.*").withColumn("hour", epoch_hour(F.col("at")))
    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("station_id", "hour").agg(F.sum("change").alias("change")).select(
        "station_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    # Ends sort before starts at the same instant.
    within = Window.partitionBy("station_id", "hour").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    load = events.withColumn("load", F.sum("change").over(within)).join(carried, ["station_id", "hour"]).select(
        "station_id", "at", (F.col("load") + F.col("carried")).alias("load"))
    peaks = load.groupBy("station_id").agg(F.max("load").alias("peak"), F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_time"))
    peak = F.coalesce(F.col("peak"), F.lit(0)).cast("long")
    return rows.select("station_id").distinct().join(peaks, "station_id", "left").select(
        "station_id", peak.alias("peak_sessions"), "peak_time", F.greatest(peak, F.lit(2)).cast("int").alias("capacity"))


def _hour_buckets(sessions: DataFrame) -> DataFrame:
    """Sessions with disconnect > connection, one row per epoch hour they overlap."""
    first = epoch_hour(F.col("connection_time"))
    last = epoch_hour(F.timestamp_micros(F.unix_micros("disconnect_time") - F.lit(1)))
    return sessions.filter(F.col("disconnect_time") > F.col("connection_time")).withColumn(
        "bucket", F.explode(F.sequence(first, last))
    )


def active_at(sessions: DataFrame, instants: DataFrame, instant_col: str = "instant") -> DataFrame:
    """Pairs (instant row, session row) of a station with connection <= instant < disconnect.

    Equi-join on station and hour bucket, then the exact interval test. Both
    inputs keep all their columns.
    """
    inst = instants.withColumn("bucket", epoch_hour(F.col(instant_col)))
    cond = (F.col("connection_time") <= F.col(instant_col)) & (F.col(instant_col) < F.col("disconnect_time"))
    return inst.join(_hour_buckets(sessions), on=["bucket", "station_id"], how="inner").filter(cond).drop("bucket")


def request_instants(requests: DataFrame) -> DataFrame:
    """App requests with ``instant`` = arrival_time, or requested_at when missing."""
    return requests.withColumn("instant", F.coalesce(F.col("arrival_time"), F.col("requested_at")))


def _hourly_loads(sessions: DataFrame, hours: DataFrame) -> DataFrame:
    """(bucket, station_id, since, until, active_sessions): the stretches of the given epoch hours in which a station's load stays the same and is not zero."""
    hour = lambda n: F.timestamp_micros((F.col("bucket") + n) * US_PER_HOUR)
    events = _hour_buckets(sessions).join(hours, "bucket", "left_semi").select("bucket", "station_id", F.inline(F.array(
        F.struct(F.greatest("connection_time", hour(0)).alias("since"), F.lit(1).alias("change")),
        F.struct(F.least("disconnect_time", hour(1)).alias("since"), F.lit(-1).alias("change")))))
    order = Window.partitionBy("bucket", "station_id").orderBy("since")
    return events.groupBy("bucket", "station_id", "since").agg(F.sum("change").alias("change")).select(
        "bucket", "station_id", "since", F.lead("since").over(order).alias("until"), F.sum("change").over(order).alias("active_sessions")).filter("active_sessions > 0")


def occupancy_at_instants(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Sessions plugged in at each request's instant, per station; idle stations are absent.

    The result has a row for every request and station in use, so it outgrows
    both tables. The loads of the stations are counted first; then each row of
    the result comes from one match and is neither moved nor grouped again. Each
    hour's stations are dealt over ``HOUR_SHARES`` tasks and its instants go to
    all of them, so a peak hour is not one task's work.
    """
    sess = sessions.filter(
        F.col("station_id").isNotNull() & F.col("connection_time").isNotNull() & F.col("disconnect_time").isNotNull()
    ).select("station_id", "connection_time", "disconnect_time")
    inst = request_instants(requests).groupBy("request_id", "instant").agg(F.count(F.lit(1)).alias("copies")).withColumn("bucket", epoch_hour(F.col("instant")))
    hours = request_instants(requests).select(epoch_hour(F.col("instant")).alias("bucket")).distinct()
    loads = _hourly_loads(sess, hours).withColumn("share", F.pmod(F.xxhash64("station_id"), F.lit(HOUR_SHARES)).cast("int"))
    inst = inst.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOUR_SHARES - 1))))
    return inst.join(loads, ["bucket", "share"]).filter("since <= instant and instant < until").select(
        "request_id", "instant", "station_id", (F.col("active_sessions") * F.col("copies")).alias("active_sessions"))


def wait_times(sessions: DataFrame, requests: DataFrame, busy_minutes: float = 5.0) -> DataFrame:
    """Minutes until the first plugged-in vehicle at the requested station leaves.

    0 when nothing is plugged in (or the station is null or unknown). Reported
    to 2 dp; 'Busy' when the unrounded wait exceeds ``busy_minutes``.
    """
    sess = sessions.filter(
        F.col("station_id").isNotNull() & F.col("connection_time").isNotNull() & F.col("disconnect_time").isNotNull()
    ).select("station_id", "connection_time", "disconnect_time")
    reqs = request_instants(requests).select("request_id", "station_id", "arrival_time", "instant")
    first_free = (
        active_at(sess, reqs.filter(F.col("station_id").isNotNull()).select("request_id", "station_id", "instant"))
        .groupBy("request_id").agg(F.min("disconnect_time").alias("first_free"))
    )
    w = F.coalesce(minutes_between(F.col("instant"), F.col("first_free")), F.lit(0.0))
    return reqs.join(first_free, on="request_id", how="left").select(
        "request_id", "station_id", "arrival_time",
        round_half_even(w, 2).alias("wait_minutes"),
        F.when(w > busy_minutes, F.lit("Busy")).otherwise(F.lit("Available")).alias("status"),
    )


def station_snapshot(sessions: DataFrame, capacity: DataFrame, as_of: Column) -> DataFrame:
    """Occupancy of every capacity station at ``as_of``.

    total = live capacity; active = usable sessions with connection <= as_of <
    disconnect (repeats each count); occupancy_pct = min(100, floor(active /
    total * 100)); wait = 0 when a charger is free, else whole minutes to the
    first disconnect among the active sessions.
    """
    usable = usable_sessions(sessions, require_station=True)
    active = (
        usable.filter((F.col("connection_time") <= as_of) & (as_of < F.col("disconnect_time")))
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("active"), F.min("disconnect_time").alias("first_free"))
    )
    snap = capacity.select("station_id", F.col("live_capacity").alias("total")).join(active, "station_id", "left")
    act = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    avail = F.greatest(F.col("total") - act, F.lit(0)).cast("long")
    pct = F.least(F.lit(100), F.floor(act / F.col("total") * 100.0)).cast("int")
    wait = F.when(avail > 0, F.lit(0)).otherwise(F.floor(minutes_between(as_of, F.col("first_free")))).cast("long")
    return snap.select(
        "station_id", F.col("total").cast("int").alias("total"), act.alias("active"), avail.alias("available"),
        pct.alias("occupancy_pct"), congestion_level(pct).alias("level"), wait.alias("wait_minutes"),
    )


def profile_lookup(profile: DataFrame) -> DataFrame:
    """One row per station: its profile cells keyed by weekday * 24 + hour, and its weekday means.

    A station has at most 168 cells and 7 weekday means, so the maps are
    bounded whatever the data volume. Building them once lets every lookup
    (target hour, six outlook hours, weekday fallback) use one equi-join on
    station instead of re-deriving the profile for each join.
    """
    by_day = profile.groupBy("station_id", "weekday").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "avg_sessions"))).alias("hours"),
        F.avg("avg_sessions").alias("day_mean"))
    return by_day.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "hours"))).alias("cells"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "day_mean"))).alias("day_means"))


def lookup_cell(hour: Column, day: Column) -> Column:
    """The profile cell of (hour, weekday) from a ``profile_lookup`` row, or null."""
    return F.col("cells")[day][hour]


def lookup_expected(hour: Column, day: Column) -> tuple[Column, Column]:
    """(expected value, source) for (hour, weekday): the cell, else the weekday mean, else 1.0."""
    cell = lookup_cell(hour, day)
    mean = F.col("day_means")[day]
    source = (F.when(cell.isNotNull(), F.lit("cell")).when(mean.isNotNull(), F.lit("weekday_mean"))
              .otherwise(F.lit("default")))
    return F.coalesce(cell, mean, F.lit(1.0)), source


def expected_sessions(targets: DataFrame, profile: DataFrame) -> DataFrame:
    """Expected occupying sessions for targets with (station_id, hour, weekday).

    The profile cell when present ('cell'); else the mean of the station's
    cells on that weekday ('weekday_mean'); else 1.0 ('default'). One left
    equi-join on station with the per-station lookup row.
    """
    j = targets.join(profile_lookup(profile), "station_id", "left")
    value, source = lookup_expected(F.col("hour"), F.col("weekday"))
    return j.withColumn("expected", value).withColumn("source", source).drop("cells", "day_means")


def request_expected_sessions(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Expected sessions for each app request's station at its arrival (or request) hour."""
    t = F.coalesce(F.col("arrival_time"), F.col("requested_at"))
    targets = requests.select("request_id", "station_id", hour_of_day(t).alias("hour"), weekday(t).alias("weekday"))
    return expected_sessions(targets, profile).select("request_id", "station_id", "hour", "weekday", "expected", "source")


WEEK = 168


def station_outages(sessions: DataFrame, chance: float = 0.001) -> DataFrame:
    """Spells without any vehicle that a station's usual traffic makes less likely than ``chance``.

    A station is watched from the hour of its first connection to the last one
    of any station. Its expected arrivals come from its mean per hour of the
    week; the chance of none is that of a Poisson count. Hours are handled as
    numbers: a spell is the gap between merged stays, and the arrivals it should
    have seen follow from how often it holds each hour of the week, so neither
    long spells nor long stays are expanded into rows.
    """
    stays = sessions.filter(F.col("station_id").isNotNull() & (F.col("disconnect_time") > F.col("connection_time"))).select(
        "station_id", "session_id", epoch_hour(F.col("connection_time")).alias("since"), epoch_hour(hour_ceil(F.col("disconnect_time"))).alias("until"))
    end = stays.select(F.max("since") + 1).scalar()

    def held(since: Column, until: Column, slot: Column) -> Column:
        """How many hours from ``since`` up to ``until`` are hour ``slot`` of the week."""
        return F.floor((until - 1 - slot) / WEEK) - F.floor((since - 1 - slot) / WEEK)

    arrivals = stays.select("station_id", "session_id", "since").distinct().groupBy(
        "station_id", F.pmod("since", F.lit(WEEK)).alias("slot")).agg(F.count(F.lit(1)).alias("n"), F.min("since").alias("first"))
    usual = arrivals.groupBy("station_id").agg(
        F.min("first").alias("first"), F.collect_list(F.struct("slot", "n")).alias("slots")).withColumn("end", end).select(
        "station_id", "end", F.transform("slots", lambda s: F.struct(
            s["slot"].alias("slot"), (s["n"] / held(F.col("first"), F.col("end"), s["slot"])).alias("rate"))).alias("rates"))

    # One row per station and hour of connection, however busy the station is.
    hours = stays.groupBy("station_id", "since").agg(F.max("until").alias("until"))
    order = Window.partitionBy("station_id").orderBy("since")
    covered = hours.select("station_id", F.max("until").over(order).alias("start"), F.lead("since").over(order).alias("next"))
    spells = covered.join(usual, "station_id").withColumn("stop", F.coalesce("next", "end")).filter("stop > start")
    expected = F.aggregate("rates", F.lit(0.0), lambda total, r: total + r["rate"] * held(F.col("start"), F.col("stop"), r["slot"]))
    hour = lambda c: F.timestamp_micros(F.col(c) * US_PER_HOUR)
    return spells.select("station_id", hour("start").alias("start_hour"), hour("stop").alias("end_hour"), expected.alias("expected_arrivals"),
                         F.col("next").isNull().alias("ongoing")).withColumn("chance", F.exp(-F.col("expected_arrivals"))).filter(
        F.col("chance") < chance).select("station_id", "start_hour", "end_hour", "expected_arrivals", "chance", "ongoing")
