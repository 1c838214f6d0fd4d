"""Compare valuations and projections with actual results."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr, min_by, year

from hashmark.functions.numbers import pearson_correlation
from hashmark.functions.scoring import age_cutoff
from hashmark.operators.budget import MIN_PRICE, allocate_budget
from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.operators.relational import drop_null_keys
from hashmark.operators.sequences import with_row_number
from hashmark.plans.identity.resolution import get_registry_order_column
from hashmark.plans.routes import weekly as route_weeks
from hashmark.plans.selection import with_next_season
from hashmark.plans.valuation.rankings import replacement_levels
from hashmark.scratch import materialize
from hashmark.settings import AGE_CUTOFFS, DEFAULT_LEAGUE, League

SEASON_KEY = ["season", "player_id", "position"]


def compute_earned_prices(
    seasons: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Compute auction prices per season from actual points; null if no player has value over replacement.

    Values are integers (tenths of a point, scaled by the QB premium's numerator or denominator), so ties in
    ranking and rounding are exact.
    """
    premium = Fraction(league.qb_premium).limit_denominator(10_000)
    totals = materialize(seasons.select(*SEASON_KEY, "tenths"))
    levels = broadcast_summary(replacement_levels(totals, "tenths", league, ["season"]))
    with_levels = join_lookup(totals, levels, ["season", "position"])
    factor = f"if(position = 'QB', {premium.numerator}, {premium.denominator})"
    valued = with_levels.withColumn(
        "value", expr(f"greatest(tenths - replacement_level, 0) * {factor}")
    )
    ranked = with_row_number(
        valued,
        ["season"],
        [desc("value"), desc("tenths"), "player_id", "position"],
        "rank",
    )

    pools = ranked.where(col("rank") <= league.top_n).select("season", "rank", "value")
    prices = broadcast_summary(
        allocate_budget(pools, "value", league.budget, league.top_n, ["season"])
    )
    min_prices = prices.where("rank = 1 AND auction_value IS NOT NULL").selectExpr(
        "season", f"{MIN_PRICE} AS minimum"
    )
    priced = join_lookup(
        ranked, prices.select("season", "rank", "auction_value"), ["season", "rank"]
    )
    return join_lookup(priced, broadcast_summary(min_prices), ["season"]).selectExpr(
        *SEASON_KEY,
        "tenths / 10 AS points",
        f"value / {10 * premium.denominator} AS vor_adj",
        "rank",
        "coalesce(auction_value, minimum) AS auction_value",
    )


def compute_projection_errors(projected: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute projection error metrics per season and position. ``projected`` must have resolved IDs."""
    actuals = seasons.select(*SEASON_KEY, "points")
    joined = join_lookup(
        projected.withColumnRenamed("gsis_id", "player_id"), actuals, SEASON_KEY
    )
    errors = joined.groupBy("season", "position").agg(
        count("*").alias("projected"),
        count("points").alias("matched"),
        expr("avg(proj_pts) FILTER (WHERE points IS NOT NULL) AS mean_projected"),
        avg("points").alias("mean_actual"),
        expr("avg(abs(proj_pts - points)) AS mean_abs_error"),
        pearson_correlation("proj_pts", "points").alias("correlation"),
    )
    return errors.where("matched > 0")


def build_draft_board(
    auction_values: DataFrame, finishes: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Join auction prices to one past season's finishes and route metrics, with one row per priced player."""
    points = finishes.selectExpr(
        "player_id", "position", "points AS last_points", "finish AS last_finish"
    )
    totals = weeks.groupBy(col("gsis_id").alias("player_id")).agg(
        *route_weeks.sum_aggregates()
    )
    routes = totals.select(
        "player_id",
        col("routes").cast("double").alias("last_routes"),
        route_weeks.per_route_rate("receiving_yards").alias("last_yprr"),
    )
    board = auction_values.select(
        "rank", "player_id", "player_name", "position", "auction_value", "tier"
    )
    return join_lookup(
        join_lookup(board, points, ["player_id", "position"]), routes, ["player_id"]
    )


def with_age(seasons: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``age`` as season minus birth year, using the player's first non-null birth date in the registry."""
    birth_years = (
        drop_null_keys(registry, ["gsis_id", "birth_date"])
        .groupBy(col("gsis_id").alias("player_id"))
        .agg(
            min_by(year("birth_date"), get_registry_order_column(registry)).alias(
                "birth_year"
            )
        )
    )
    return (
        join_lookup(seasons, birth_years, ["player_id"])
        .withColumn("age", expr("season - birth_year"))
        .drop("birth_year")
    )


def compute_retention_by_age(
    seasons: DataFrame,
    registry: DataFrame,
    cutoffs: Sequence[int] = AGE_CUTOFFS,
    min_weeks: int = 3,
) -> DataFrame:
    """Compute the season-over-season ratio of mean weekly points per position and age band."""
    qualified = seasons.where(col("weeks") >= min_weeks)
    season_pairs = with_next_season(
        qualified, ["player_id", "position"], ["points_per_week"]
    )
    pairs_with_age = with_age(
        season_pairs.where("next_points_per_week IS NOT NULL"), registry
    )
    return (
        pairs_with_age.withColumn("age_cutoff", age_cutoff(col("age"), cutoffs))
        .where("age_cutoff IS NOT NULL")
        .groupBy("position", "age_cutoff")
        .agg(
            count("*").alias("pairs"),
            avg("points_per_week").alias("mean_before"),
            avg("next_points_per_week").alias("mean_after"),
        )
        .withColumn(
            "retention", expr("if(mean_before > 0, mean_after / mean_before, NULL)")
        )
    )
