"""Numeric cleaning and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, greatest, lit, sqrt, when

# Differences below this are floating-point noise.
NOISE_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def snap_to_zero(value: Column, tolerance: float = NOISE_TOLERANCE) -> Column:
    """Set values within `tolerance` of zero to 0, so results don't depend on summation order."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def total(value: Column) -> Column:
    """Sum a group's values, returning exactly 0 if there are none or they cancel out."""
    return snap_to_zero(coalesce(F.sum(value), lit(0.0)))


def has_variation(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def mean_absolute(error: Column) -> Column:
    return avg(F.abs(error))


def root_mean_square(error: Column) -> Column:
    """Compute RMSE, floored at `mean_absolute` because rounding can push it lower when all errors are equal."""
    return greatest(sqrt(avg(error * error)), mean_absolute(error))
