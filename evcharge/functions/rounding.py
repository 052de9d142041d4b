"""Rounding at a number of decimals.

Rounding at d decimals scales by 10^d, rounds to a whole number and divides
back. Doing the scaling first makes Spark and other SQL engines agree on every
tie, which rounding a double directly at d places does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, decimals: int = 0) -> Column:
    """Banker's rounding of ``col`` at ``decimals`` places."""
    if decimals == 0:
        return F.bround(col, 0)
    scale = float(10 ** decimals)
    return F.bround(col * F.lit(scale), 0) / F.lit(scale)


def round_half_up(col: Column, decimals: int = 0) -> Column:
    """Rounding with ties away from zero at ``decimals`` places."""
    if decimals == 0:
        return F.round(col, 0)
    scale = float(10 ** decimals)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)
