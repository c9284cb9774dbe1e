"""Numeric predicates and column expressions for measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values within this tolerance are treated as equal. It exceeds single-precision rounding error.
TOLERANCE = 0.0005


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def valid_rain_or_null(rain: Column) -> Column:
    """Keep finite, non-negative rainfall; return null for NaN and sentinels such as -999."""
    return F.when((rain >= 0) & (rain < math.inf), rain)


def differs(left: Column, right: Column) -> Column:
    """Check whether both values are non-null and differ by more than ``TOLERANCE``."""
    return F.coalesce(F.abs(left - right) > TOLERANCE, F.lit(False))


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def quantize(value: Column, step: float) -> Column:
    """Convert the value to a whole number of steps, rounding half away from zero."""
    steps = value * round(1 / step)
    nearest = F.rint(steps)
    return F.when(F.abs(steps - nearest) == 0.5, steps + F.signum(steps) / 2).otherwise(
        nearest
    )


def array_median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1)) / 2
        + F.get(ordered, F.shiftright(size, 1)) / 2
    )
