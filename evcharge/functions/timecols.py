"""UTC time arithmetic on microsecond timestamps.

Hour floors, hours of day and weekdays are computed from epoch microseconds,
so they are exact, stay inside whole-stage codegen and do not depend on the
session time zone. Calendar fields that need a calendar (month, ISO week, day
of month) are taken from the UTC date, which is zone-free as well.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_MINUTE = 60_000_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def timestamp_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant given as text or a datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _us(ts: Column) -> Column:
    return F.unix_micros(ts)


def hour_floor(ts: Column) -> Column:
    """The UTC clock hour that contains ``ts``."""
    us = _us(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def hour_ceil(ts: Column) -> Column:
    """The first UTC hour start at or after ``ts`` (a time on the hour is its own ceiling)."""
    us = _us(ts)
    rem = F.pmod(us, F.lit(US_PER_HOUR))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + F.lit(US_PER_HOUR)))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC, as a long."""
    us = _us(ts)
    return ((us - F.pmod(us, F.lit(US_PER_HOUR))) / F.lit(US_PER_HOUR)).cast("long")


def add_hours(ts: Column, hours) -> Column:
    """``ts`` shifted by a whole number of hours (a Column or an int)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(_us(ts) + h.cast("long") * F.lit(US_PER_HOUR))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.floor(F.pmod(_us(ts), F.lit(US_PER_DAY)) / F.lit(US_PER_HOUR)).cast("int")


def weekday(ts: Column) -> Column:
    """UTC day of week with Monday = 0 (1970-01-01 was a Thursday)."""
    us = _us(ts)
    day = (us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)
    return F.pmod(day.cast("long") + F.lit(3), F.lit(7)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    us = _us(ts)
    day = ((us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours from the microsecond difference; may be negative."""
    return (_us(end) - _us(start)) / F.lit(float(US_PER_HOUR))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes from the microsecond difference; may be negative."""
    return (_us(end) - _us(start)) / F.lit(float(US_PER_MINUTE))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2π value / period."""
    angle = F.lit(2.0 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_features(ts: Column, prefix: str = "") -> list[Column]:
    """Hour, weekday (Monday = 0), month, ISO week, day of month and a weekend flag."""
    d = utc_date(ts)
    return [
        hour_of_day(ts).alias(f"{prefix}hour"),
        weekday(ts).alias(f"{prefix}weekday"),
        F.month(d).alias(f"{prefix}month"),
        F.weekofyear(d).alias(f"{prefix}week"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        (weekday(ts) >= 5).cast("int").alias(f"{prefix}is_weekend"),
    ]


def hour_label(ts: Column) -> Column:
    """Two-digit 12-hour clock label such as '12 PM' or '01 AM', in UTC."""
    h = hour_of_day(ts)
    h12 = F.pmod(h + F.lit(11), F.lit(12)) + F.lit(1)
    return F.concat(
        F.lpad(h12.cast("string"), 2, "0"),
        F.lit(" "),
        F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )
