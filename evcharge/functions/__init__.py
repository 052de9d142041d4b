"""Native Column expressions used by every job (no Python UDFs)."""

from evcharge.functions.rounding import round_half_even, round_half_up
from evcharge.functions.timecols import (
    US_PER_DAY,
    US_PER_HOUR,
    US_PER_MINUTE,
    add_hours,
    calendar_features,
    cyclical,
    epoch_hour,
    hour_ceil,
    hour_floor,
    hour_label,
    hour_of_day,
    hours_between,
    minutes_between,
    timestamp_literal,
    utc_date,
    weekday,
)
from evcharge.functions.geo import EARTH_RADIUS_KM, haversine_km, segment_distance_deg
from evcharge.functions.scoring import (
    arrival_probability,
    congestion_level,
    parse_power_kw,
    placeholder_counts,
    queue_wait,
)
from evcharge.functions.text import blank_to_null, is_decimal_text, parse_utc_text, strip_ws

__all__ = [
    "US_PER_DAY", "US_PER_HOUR", "US_PER_MINUTE", "EARTH_RADIUS_KM",
    "add_hours", "arrival_probability", "blank_to_null", "calendar_features",
    "congestion_level", "cyclical", "epoch_hour", "haversine_km", "hour_ceil",
    "hour_floor", "hour_label", "hour_of_day", "hours_between", "is_decimal_text",
    "minutes_between", "parse_power_kw", "parse_utc_text", "placeholder_counts",
    "queue_wait", "round_half_even", "round_half_up", "segment_distance_deg",
    "strip_ws", "timestamp_literal", "utc_date", "weekday",
]
