"""An age curve fitted on career data, to replace the manually configured one.

A player's value covers the next few seasons, not just the upcoming one. ``retention`` is the fraction of weekly
points that players of a given age still score a year later, counting those who left the league as zero.
Compounding it gives discounted future production, and the multiplier normalizes that by its value at prime age.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    ln,
    try_divide,
    when,
    zeroifnull,
)

from hashmark.functions.numbers import clip
from hashmark.functions.scoring import age_multiplier
from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.operators.relational import literal_table
from hashmark.plans.selection import with_next_season
from hashmark.plans.valuation.hindsight import with_age
from hashmark.scratch import materialize
from hashmark.settings import DEFAULT_LEAGUE, League

YOUNGEST, PRIME, OLDEST = 21, 27, 38

# An age's own observations outweigh its position's trend once it has this many seasons.
_TREND_SEASONS = 100
_RETENTION_BOUNDS = (0.05, 1.25)


def fit_age_curve(
    seasons: DataFrame,
    registry: DataFrame,
    league: League = DEFAULT_LEAGUE,
    horizon: int = 4,
    discount: float = 0.85,
    min_weeks: int = 3,
) -> DataFrame:
    """Return one row per position and age, with the fitted ``multiplier`` and the league's configured one.

    ``horizon`` is the number of seasons to include, and ``discount`` is the per-season discount factor.
    A position with no observations gets a flat curve.
    """
    ages = [
        {"position": name, "age": age}
        for name in league.positions
        for age in range(YOUNGEST, OLDEST + horizon)
    ]
    grid = literal_table(seasons.sparkSession, ages, "position string, age int")
    observed = grid.join(
        _compute_observed_retention(seasons, registry, min_weeks),
        ["position", "age"],
        "left",
    )

    # From here on there is one row per position and age.
    age_window = Window.partitionBy("position").orderBy("age")
    log_cumulative_retention = F.sum(ln(col("retention") * discount)).over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prime_value = F.max(when(col("age") == PRIME, col("career_value"))).over(
        Window.partitionBy("position")
    )
    return (
        _smooth_retention(observed.fillna({"seasons": 0}))
        .withColumn("kept", exp(zeroifnull(log_cumulative_retention)))
        .withColumn(
            "career_value",
            F.sum("kept").over(age_window.rowsBetween(0, horizon - 1)) / col("kept"),
        )
        .withColumn("multiplier", col("career_value") / prime_value)
        .withColumn("configured_multiplier", age_multiplier(league, col("age")))
        .where(col("age") <= OLDEST)
        .select(
            "position",
            "age",
            "seasons",
            "retention",
            "career_value",
            "multiplier",
            "configured_multiplier",
        )
    )


def with_learned_curve(league: League, curve: DataFrame) -> League:
    """Return a copy of ``league`` using a :func:`fit_age_curve` result. The oldest age band keeps its upper bound."""
    multiplier_lookup = {
        (row.position, row.age): row.multiplier for row in curve.collect()
    }
    ages = range(YOUNGEST, OLDEST + 1)
    multipliers = {
        position: tuple(multiplier_lookup[position, age] for age in ages)
        for position in league.positions
    }
    cutoffs = (*ages[:-1], max((OLDEST, *league.age_cutoffs)))
    return replace(league, age_cutoffs=cutoffs, age_multipliers=multipliers)


def _compute_observed_retention(
    seasons: DataFrame, registry: DataFrame, min_weeks: int
) -> DataFrame:
    """Compute year-over-year retention by position and age.

    A season is included only if the feed covers the next one; otherwise every player would appear to have left.
    """
    season_points = seasons.select(
        "player_id", "position", "season", "weeks", "points_per_week"
    )
    season_pairs = materialize(
        with_next_season(season_points, ["player_id", "position"], ["points_per_week"])
    )
    eligible_seasons = broadcast_summary(
        season_pairs.selectExpr("season - 1 AS season").distinct()
    )
    qualified_pairs = join_lookup(
        season_pairs.where(col("weeks") >= min_weeks),
        eligible_seasons,
        ["season"],
        "left_semi",
    )
    return (
        with_age(qualified_pairs.where("points_per_week > 0"), registry)
        .groupBy("position", "age")
        .agg(
            count("*").alias("seasons"),
            expr(
                "zeroifnull(sum(next_points_per_week)) / sum(points_per_week) AS observed"
            ),
        )
    )


def _smooth_retention(age_stats: DataFrame) -> DataFrame:
    """Add ``retention``: each age's observed value shrunk toward its position's weighted linear trend."""
    position_window = Window.partitionBy("position")

    def weighted_mean(term: str) -> Column:
        return try_divide(
            F.sum(expr(f"seasons * {term}")).over(position_window),
            F.sum("seasons").over(position_window),
        )

    centered = age_stats.withColumns(
        {"years": col("age") - weighted_mean("age"), "level": weighted_mean("observed")}
    )
    # Adding 1 to the denominator shrinks the slope toward zero when the observed ages have low variance.
    slope = weighted_mean("years * observed") / (weighted_mean("years * years") + 1)
    with_trend = centered.withColumn(
        "trend", coalesce(col("level") + col("years") * slope, lit(1.0))
    )
    smoothed = expr(
        f"trend + zeroifnull(observed - trend) * seasons / (seasons + {_TREND_SEASONS})"
    )
    return with_trend.withColumn("retention", clip(smoothed, *_RETENTION_BOUNDS))
