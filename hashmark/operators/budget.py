"""Allocate an integer budget across a pool in proportion to value, leaving no remainder.

A pool is a top-k result with a ``rank`` column, so each window partition holds at most ``slots`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, rint, struct, when
from pyspark.sql.types import IntegralType

MIN_PRICE = 1


def _full_pool_window(group_keys: Sequence[str]) -> WindowSpec:
    """Return a window over the whole pool, ordered by rank so that floating-point sums are deterministic."""
    rank_window = Window.partitionBy(*group_keys).orderBy("rank")
    return rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def allocate_base_prices(
    pool: DataFrame,
    value_col: str,
    budget: Column | int,
    slots: Column | int,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``base_price``: the minimum price plus a share of the budget left after reserving each slot's minimum.

    Prices are rounded half to even, and are null if the pool's total value isn't positive. For integer values,
    division is done last so that rounding ties are exact.
    """
    total_value = F.sum(value_col).over(_full_pool_window(group_keys))
    remaining_budget = budget - slots * MIN_PRICE
    if isinstance(pool.schema[value_col].dataType, IntegralType):
        price = (
            total_value * MIN_PRICE + col(value_col) * remaining_budget
        ) / total_value
    else:
        price = MIN_PRICE + col(value_col) / total_value * remaining_budget
    rounded = greatest(rint(price).cast("long"), lit(MIN_PRICE))
    return pool.withColumn("base_price", when(total_value > 0, rounded))


def correct_rounding_error(
    pool: DataFrame, budget: Column | int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``auction_value``: the base price, with the pool's rounding error applied to the highest-priced row."""
    pool_window = _full_pool_window(group_keys)
    rounding_error = budget - F.sum("base_price").over(pool_window)
    max_price_rank = max_by("rank", struct("base_price", -col("rank"))).over(
        pool_window
    )
    correction = when(col("rank") == max_price_rank, rounding_error).otherwise(0)
    return pool.withColumn("auction_value", col("base_price") + correction)


def allocate_budget(
    pool: DataFrame,
    value_col: str,
    budget: Column | int,
    slots: Column | int,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``base_price`` and an ``auction_value`` that sums to exactly ``budget`` in each group."""
    return correct_rounding_error(
        allocate_base_prices(pool, value_col, budget, slots, group_keys),
        budget,
        group_keys,
    )
