"""Exact integer coordinate arithmetic and distances as column expressions.

Coordinates are held as integer micro-degrees so that sums and interpolation do
not depend on row order or floating-point association.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8  # mean Earth radius in metres


def micro(col) -> Column:
    """Degrees to integer micro-degrees, rounding half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(1_000_000)).try_cast("long")


def degrees(micro_col: Column) -> Column:
    """Integer micro-degrees back to degrees."""
    return micro_col.cast("double") / F.lit(1_000_000.0)


def floor_div(a: Column, b: Column) -> Column:
    """Floor division of integers for a positive divisor, exact for negatives."""
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def round_ratio(num: Column, den: Column) -> Column:
    """floor(num / den + 0.5) for integers with den != 0, in exact arithmetic."""
    sign = F.when(den < 0, F.lit(-1)).otherwise(F.lit(1))
    n2, d2 = num * sign, den * sign
    return floor_div(n2 * 2 + d2, d2 * 2)


def centre(sum_micro: Column, count: Column) -> Column:
    """floor(sum / (2 * count) + 0.5) for a sum of from+to endpoints, in degrees."""
    return degrees(floor_div(sum_micro + count, count * 2))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
