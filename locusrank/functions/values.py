"""Helpers for numeric values, nulls and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    date_from_unix_date,
    floor,
    least,
    lit,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark would otherwise sort NaN above every valid score."""
    return when(F.abs(value) < float("inf"), value)


def stable_mean(name: str) -> Column:
    """Compute the mean, avoiding floating-point error when the values are all equal or cancel to zero."""
    mean = avg(name)
    min_value = F.min(name)
    max_value = F.max(name)
    is_near_zero = F.abs(mean) < 1e-15 * least(-min_value, max_value)
    return (
        when(min_value == max_value, min_value).when(is_near_zero, 0.0).otherwise(mean)
    )


def or_zero(name: str) -> Column:
    """Fill nulls in a count column with 0, typically after an outer join."""
    return coalesce(name, lit(0)).alias(name)


def coalesce_false(name: str) -> Column:
    """Fill nulls in a boolean column with false, typically after an outer join."""
    return coalesce(name, lit(False)).alias(name)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )
