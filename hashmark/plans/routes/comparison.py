"""Route efficiency analysis: peer percentiles, year-over-year stability, shrinkage and confidence intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from hashmark.functions.numbers import DECIMAL_SCALE, pearson_correlation
from hashmark.operators.bootstrap import bootstrap_ratio_interval
from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.operators.ranking import with_rank
from hashmark.plans.routes.estimate import STINT_KEY
from hashmark.plans.routes.weekly import per_route_rate, sum_aggregates
from hashmark.plans.selection import with_next_season
from hashmark.scratch import materialize
from hashmark.settings import MIN_ROUTES

PRIOR_STRENGTHS = (0, 25, 50, 100, 200, 400, 800, 1600)


def compute_percentiles(yprr_table: DataFrame) -> DataFrame:
    """Compute each row's rank and percentile within its season and position, and the group's pooled rate."""
    peer_totals = {"peer_yards": "receiving_yards", "peer_routes": "routes_est"}
    return with_rank(
        materialize(yprr_table), ["season", "position"], "yprr_est", peer_totals
    ).selectExpr(
        *STINT_KEY,
        "yprr_est",
        "peers",
        "rank AS yprr_rank",
        "try_divide(peers - (rank - 1) - ties, peers - 1) AS percentile",
        "try_divide(peer_yards, peer_routes) AS position_yprr",
    )


def compute_stability(player_seasons: DataFrame) -> DataFrame:
    """Compute the year-over-year correlation of players' YPRR and target rate, per position."""
    season_pairs = with_next_season(
        player_seasons, ["gsis_id", "position"], ["yprr", "target_rate"]
    )
    return (
        season_pairs.where("next_yprr IS NOT NULL")
        .groupBy("position")
        .agg(
            count("*").alias("pairs"),
            pearson_correlation("yprr", "next_yprr").alias("yprr_correlation"),
            pearson_correlation("target_rate", "next_target_rate").alias(
                "target_rate_correlation"
            ),
        )
    )


def shrink_to_position_mean(
    player_seasons: DataFrame, strengths: Sequence[int] = PRIOR_STRENGTHS
) -> DataFrame:
    """Shrink each season's YPRR toward its position's pooled rate, weighting that prior as ``prior_routes`` routes.

    Each position uses the prior strength that minimizes route-weighted squared error on next-season YPRR.
    All strengths are evaluated in a single aggregation.
    """

    def shrinkage_expr(strength: int | str) -> str:
        return f"yprr + (position_yprr - yprr) * {strength} / (double(routes) + {strength})"

    player_seasons = materialize(
        with_next_season(player_seasons, ["gsis_id", "position"], ["yprr", "routes"])
    )
    pooled = player_seasons.groupBy("season", "position").agg(*sum_aggregates())
    rate = per_route_rate("receiving_yards", min_routes=0).alias("position_yprr")
    joined = join_lookup(
        player_seasons,
        broadcast_summary(pooled.select("season", "position", rate)),
        ["season", "position"],
    )
    losses = [
        struct(
            expr(
                f"zeroifnull(sum(double(next_routes) * pow({shrinkage_expr(strength)} - next_yprr, 2))) AS loss"
            ),
            lit(strength).alias("strength"),
        )
        for strength in strengths
    ]
    best_strengths = joined.groupBy("position").agg(
        array_min(array(*losses))["strength"].alias("prior_routes")
    )
    return join_lookup(
        joined, broadcast_summary(best_strengths), ["position"]
    ).selectExpr(
        "gsis_id",
        "position",
        "season",
        "routes",
        "position_yprr",
        "prior_routes",
        f"{shrinkage_expr('prior_routes')} AS shrunk_yprr",
    )


def bootstrap_confidence_intervals(
    player_weeks: DataFrame, min_weeks: int = 3, min_routes: float = MIN_ROUTES
) -> DataFrame:
    """Compute a 90% confidence interval for each player-season's YPRR by resampling its weeks."""
    scale = 10**DECIMAL_SCALE
    observation = expr(
        f"struct(double(receiving_yards) * {scale} AS yards, double(routes * {scale}) AS routes)"
    )
    player_seasons = (
        player_weeks.where("routes > 0")
        .groupBy("gsis_id", "season")
        .agg(
            count("*").alias("weeks"),
            *sum_aggregates(),
            sort_array(collect_list(observation)).alias("sample"),
        )
        .where((col("weeks") >= min_weeks) & (col("routes") >= min_routes))
    )
    return player_seasons.withColumn(
        "bounds", bootstrap_ratio_interval(col("sample.yards"), col("sample.routes"))
    ).select(
        "gsis_id",
        "season",
        "weeks",
        per_route_rate("receiving_yards", min_routes=min_routes).alias("yprr"),
        col("bounds.low").alias("yprr_low"),
        col("bounds.high").alias("yprr_high"),
    )
