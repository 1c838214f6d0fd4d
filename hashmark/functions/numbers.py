"""Numeric helpers for missing values, exact sums and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    raise_error,
    rint,
    signum,
    stddev_pop,
    try_divide,
    when,
)

DECIMAL_SCALE = 6


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def to_exact_decimal(column: str) -> Column:
    """Cast a column to a decimal with scale 6. Non-finite values become null; magnitudes >= 1e22 raise an error.

    A sum of doubles depends on partition order. A sum of decimals doesn't, so totals are deterministic
    when rounded or compared with a threshold.
    """
    overflow_error = raise_error(
        concat(lit(f"{column} is too large to be summed exactly: "), col(column))
    )
    return coalesce(
        col(column).try_cast(f"decimal(28,{DECIMAL_SCALE})"),
        when(is_finite(column), overflow_error),
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a sum of :func:`to_exact_decimal` values. Equal fractions yield identical doubles."""
    scale = 10**DECIMAL_SCALE
    return try_divide(
        numerator.cast("double") * scale, (denominator * scale).cast("double")
    )


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def round_scaled(value: Column, places: int) -> Column:
    """Scale by a power of ten, round half to even and scale back."""
    scale = 10**places
    return rint(value * scale) / scale


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal place, half to even, matching Python's ``round``.

    The double nearest 0.15 is slightly below it and rounds to 0.1, although multiplying it by ten gives
    exactly 1.5. Such false ties are broken using the product's rounding error, which can be computed exactly
    because 10x is 8x + 2x.
    """
    scaled = value * 10
    rounding_error = (value * 8 - scaled) + value * 2
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return (
        rint(when(is_tie, scaled + signum(rounding_error) / 4).otherwise(scaled)) / 10
    )


def pearson_correlation(x: str, y: str, min_pairs: int = 3) -> Column:
    """Aggregate non-null pairs into a correlation; null with fewer than ``min_pairs`` or if a column is constant."""
    paired_x = when(isnotnull(y), col(x))
    paired_y = when(isnotnull(x), col(y))
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    return when(
        has_variance & (count(paired_x) >= min_pairs),
        try_divide(covar_pop(x, y), stddev_product),
    )
