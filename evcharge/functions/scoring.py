"""Occupancy levels, waits, charger power and stand-in charger counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Remainders of 2^32, 2^64 and 2^96 modulo 2520. 2520 is divisible by every
# number from 1 to 9, so a 128-bit value reduced mod 2520 can then be reduced
# mod 7 or mod any charger total from 3 to 9.
_FOLD = 2520
_CHUNK_WEIGHTS = [pow(2, 32 * i, _FOLD) for i in range(4)][::-1]


def congestion_level(pct: Column) -> Column:
    """'Low' below 40 %, 'Moderate' below 70 %, else 'Busy'."""
    return (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct < 40, F.lit("Low"))
        .when(pct < 70, F.lit("Moderate"))
        .otherwise(F.lit("Busy"))
    )


def queue_wait(active: Column, available: Column, minutes_per_session: int) -> Column:
    """0 when a charger is free, else ``minutes_per_session`` per occupying session."""
    return F.when(available > 0, F.lit(0)).otherwise(active * F.lit(minutes_per_session))


def parse_power_kw(text: Column, default: float = 22.0) -> Column:
    """Charger power from text: drop the case-sensitive 'kW', strip, read a decimal, else ``default``."""
    from evcharge.functions.text import is_decimal_text, strip_ws

    cleaned = strip_ws(F.replace(text, F.lit("kW"), F.lit("")))
    return F.when(is_decimal_text(cleaned), cleaned.try_cast("double")).otherwise(F.lit(default))


def arrival_probability(rate_per_hour: Column, seconds: float = 10.0) -> Column:
    """Chance of at least one Poisson arrival within ``seconds`` at an hourly rate."""
    return F.lit(1.0) - F.exp(-rate_per_hour * F.lit(seconds / 3600.0))


def placeholder_counts(name: Column) -> Column:
    """Stand-in (total, active) charger counts from the MD5 of ``name``.

    With h the digest read as an unsigned 128-bit big-endian integer,
    total = h mod 7 + 2 and active = h mod (total + 1). The 128-bit value is
    folded mod 2520 from four 32-bit chunks, exactly.
    """
    digest = F.md5(name)
    folded = F.lit(0).cast("long")
    for i, weight in enumerate(_CHUNK_WEIGHTS):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        folded = folded + F.pmod(chunk, F.lit(_FOLD)) * F.lit(weight)
    r = F.pmod(folded, F.lit(_FOLD))
    total = F.pmod(r, F.lit(7)) + F.lit(2)
    active = F.pmod(r, total + F.lit(1))
    return F.struct(total.cast("int").alias("total"), active.cast("int").alias("active"))


assert math.lcm(*range(1, 10)) == _FOLD
