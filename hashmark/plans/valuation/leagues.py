"""Compute auction prices for multiple leagues in one pass over the projections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from hashmark.functions.scoring import (
    STAT_WEIGHTS,
    age_multiplier,
    league_points,
    weighted_points,
)
from hashmark.operators.budget import allocate_budget
from hashmark.operators.joins import join_variants
from hashmark.operators.ranking import top_n_per_group
from hashmark.plans.valuation import projections, rankings
from hashmark.scratch import materialize
from hashmark.settings import DEFAULT_LEAGUE, SKILL_POSITIONS

_HAS_DEMAND = " AND ".join(
    f"demand_{position.lower()} >= 1" for position in SKILL_POSITIONS
)


def price_leagues(forecasts: DataFrame, league_rules: DataFrame) -> DataFrame:
    """Score, rank and price each league's auction pool using its row in ``league_rules``.

    Within a position, value over replacement is monotonic in age-adjusted value, so only the top
    ``demand + top_n`` players can set the replacement level or enter the pool. Window sizes are therefore
    bounded by each league's rules, not by the number of players.
    """
    rules = _unpivot_rules_by_position(league_rules.where(_HAS_DEMAND))
    candidates = _top_players_per_league(
        forecasts.select("sleeper_id", "position", "age", *STAT_WEIGHTS), rules
    )

    level = expr("min(if(place <= demand, dyn_val, NULL))").over(
        Window.partitionBy("league_id", "position")
    )
    with_levels = candidates.withColumn("replacement_level", level)
    valued = rankings.with_qb_premium(rankings.with_vor(with_levels), col("qb_premium"))
    rank = row_number().over(
        Window.partitionBy("league_id").orderBy(*rankings.overall_order())
    )
    pools = valued.withColumn("rank", rank.cast("long")).where("rank <= top_n")
    priced = allocate_budget(
        pools, "vor_adj", col("budget"), col("top_n"), ["league_id"]
    )
    return priced.where("auction_value IS NOT NULL").select(
        "league_id", "sleeper_id", "position", "proj_pts", "rank", "auction_value"
    )


def unpriced_leagues(league_rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the leagues missing from ``prices``, with the reason for each."""
    missing = league_rules.join(
        prices.select("league_id").distinct(), "league_id", "left_anti"
    )
    return missing.selectExpr(
        "league_id",
        f"if({_HAS_DEMAND}, 'pool has no value', 'demand below 1') AS reason",
    )


def _top_players_per_league(forecasts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the top ``depth`` players by age-adjusted value for each league and position.

    Sorting all players once per league would dominate the runtime. The minimum value among any ``depth``
    players is a lower bound for the top ``depth``, so it can serve as a pre-filter threshold. Deriving it from
    the top players under default scoring makes it tight enough to prune most rows before the sort.
    """
    players = materialize(
        forecasts.withColumn(
            "age_multiplier", age_multiplier(DEFAULT_LEAGUE, col("age"))
        )
    )
    default_scored = players.withColumn(
        "default_value", league_points(DEFAULT_LEAGUE) * col("age_multiplier")
    )
    max_depth = rules.selectExpr("greatest(max(depth), 1)").first()[0]
    default_top = top_n_per_group(
        default_scored, ["position"], [desc("default_value")], max_depth
    )

    # The threshold uses unrounded points, with a tolerance on both sides to allow for rounding.
    points = weighted_points(col("pass_td_pts"), col("reception_pts"))
    lower_bound, upper_bound = (
        (points + tolerance) * col("age_multiplier") for tolerance in (-0.1, 0.1)
    )
    reference_players = join_variants(
        default_top, rules, "position", "sleeper_id"
    ).where("place <= depth")
    thresholds = reference_players.groupBy(*rules.columns).agg(
        F.min(lower_bound).alias("bar")
    )
    candidates = join_variants(
        players, materialize(thresholds), "position", "sleeper_id"
    ).where(upper_bound >= col("bar"))
    valued = rankings.adjust_for_age(projections.with_points(candidates, points))
    top_players = top_n_per_group(
        valued, ["league_id", "position"], rankings.position_order(), col("depth")
    )
    return projections.filter_positive_scores(top_players)


def _unpivot_rules_by_position(league_rules: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', ppr_{name.lower()}, demand_{name.lower()}"
        for name in SKILL_POSITIONS
    )
    return league_rules.selectExpr(
        "league_id",
        "pass_td_pts",
        "qb_premium",
        "bigint(top_n) AS top_n",
        "bigint(budget) AS budget",
        f"stack({len(SKILL_POSITIONS)}, {stack_args}) AS (position, reception_pts, demand)",
    ).withColumn("depth", expr("demand + top_n"))
