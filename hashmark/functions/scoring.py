"""Column expressions for league rules: points, age multipliers and tiers.

The rules are a small set of constants, so they are inlined into the plan as literals to avoid a join.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    try_element_at,
    when,
)

from hashmark.settings import OTHER_RECEPTION_POINTS, TIERS, League

# Points per unit of each stat; None marks the two league-specific weights. Terms are summed in this order;
# reordering them can change the last bit of the floating-point sum and therefore the rounded score.
STAT_WEIGHTS = {
    "pass_yd": 0.04,
    "pass_td": None,
    "pass_int": -2.0,
    "pass_2pt": 2.0,
    "rush_yd": 0.1,
    "rush_td": 6.0,
    "rush_2pt": 2.0,
    "rec_yd": 0.1,
    "rec_td": 6.0,
    "rec_2pt": 2.0,
    "rec": None,
    "fum_lost": -2.0,
}


def map_lookup(mapping: Mapping[str, Any], key_col: str, value_type: str) -> Column:
    """Look up each row's ``key_col`` value in a small Python mapping, returning null for missing keys."""
    return try_element_at(
        from_json(lit(json.dumps(dict(mapping))), f"map<string,{value_type}>"), key_col
    )


def weighted_points(
    pass_td_pts: Column | float, reception_pts: Column | float
) -> Column:
    """Compute unrounded points. Requires a non-null column for every stat in ``STAT_WEIGHTS``."""
    weights = STAT_WEIGHTS | {"pass_td": pass_td_pts, "rec": reception_pts}
    return reduce(
        operator.add, (col(stat) * weight for stat, weight in weights.items())
    )


def league_points(league: League) -> Column:
    """Compute :func:`weighted_points` under a league's rules, weighting receptions by the row's position."""
    reception_pts = map_lookup(league.reception_points, "position", "double")
    return weighted_points(
        float(league.pass_td_pts), coalesce(reception_pts, lit(OTHER_RECEPTION_POINTS))
    )


def age_band(age: Column, cutoffs: Sequence[float]) -> Column:
    """Return the index of the first cutoff >= ``age``, or null if the age is null, NaN or above all cutoffs."""
    return coalesce(
        *(when(age <= cutoff, band) for band, cutoff in enumerate(cutoffs)), lit(None)
    )


def age_cutoff(age: Column, cutoffs: Sequence[float]) -> Column:
    """Return the upper bound of the age band."""
    return get(lit(list(cutoffs)), age_band(age, cutoffs))


def age_multiplier(league: League, age: Column) -> Column:
    """Return the league's multiplier for the row's position and age, defaulting to 1 if none is defined."""
    age_curve = map_lookup(league.age_multipliers, "position", "array<double>")
    return coalesce(get(age_curve, age_band(age, league.age_cutoffs)), lit(1.0))


def tier_columns(price: Column) -> dict[str, Column]:
    """Return the ``tier`` and ``tier_desc`` columns for a price."""
    min_prices, names, descriptions = zip(*TIERS)
    tier_matches = (
        when(price >= min_price, index)
        for index, min_price in enumerate(min_prices[:-1])
    )
    index = coalesce(*tier_matches, lit(len(TIERS) - 1))
    return {
        "tier": get(lit(list(names)), index),
        "tier_desc": get(lit(list(descriptions)), index),
    }
