"""Intermediate results of the valuation pipeline, for tracing how a player's rank and price were derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.functions.scoring import age_multiplier, league_points
from hashmark.operators.budget import correct_rounding_error, allocate_base_prices
from hashmark.plans.identity.resolution import select_directory_players
from hashmark.plans.valuation import prices, projections, rankings
from hashmark.plans.valuation.inputs import load_player_values
from hashmark.plans.valuation.queries import age_adjusted_values
from hashmark.settings import DEFAULT_LEAGUE
from hashmark.sources.feeds import Feeds


def filter_real_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season forecasts for all seasons, excluding placeholders, with one column per stat."""
    return projections.extract_forecasts(Feeds(spark, data_dir).projections())


def join_projection_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to the player directory, keeping only skill-position players."""
    return projections.join_player_details(
        filter_real_projections(spark, data_dir), Feeds(spark, data_dir).directory()
    )


def score_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league points for every forecast, including those that score 0 or less."""
    return projections.with_points(
        join_projection_directory(spark, data_dir), league_points(DEFAULT_LEAGUE)
    )


def filter_positive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with positive projected points across all seasons."""
    return projections.filter_positive_scores(score_stat_lines(spark, data_dir))


def join_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age multiplier for every skill-position player, with or without a projection."""
    multiplier = age_multiplier(DEFAULT_LEAGUE, col("age")).alias("age_multiplier")
    return select_directory_players(Feeds(spark, data_dir).directory()).select(
        "sleeper_id", "position", "age", multiplier
    )


def join_replacement_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player's age-adjusted value to the position's replacement level."""
    with_levels = rankings.with_replacement_level(age_adjusted_values(spark, data_dir))
    return with_levels.select("sleeper_id", "position", "dyn_val", "replacement_level")


def value_over_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's value over replacement."""
    return rankings.with_vor(join_replacement_level(spark, data_dir))


def apply_scarcity_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value over replacement before and after the quarterback premium."""
    return rankings.with_qb_premium(
        value_over_replacement(spark, data_dir), DEFAULT_LEAGUE.qb_premium
    )


def split_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auction pool: the ``top_n`` players to whom the budget is allocated."""
    return prices.select_auction_pool(load_player_values(Feeds(spark, data_dir)))


def allocate_budget_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pool's rounded base prices, which may not sum to the budget."""
    return allocate_base_prices(
        split_top_n(spark, data_dir),
        "vor_adj",
        DEFAULT_LEAGUE.budget,
        DEFAULT_LEAGUE.top_n,
    )


def correct_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool's prices before and after the rounding correction that makes them sum to the budget."""
    return correct_rounding_error(
        allocate_budget_share(spark, data_dir), DEFAULT_LEAGUE.budget
    )


def union_top_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's price and whether the player is in the auction pool."""
    priced = prices.price_players(load_player_values(Feeds(spark, data_dir)))
    return priced.select("sleeper_id", "position", "in_pool", "auction_value")


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's price and tier."""
    return prices.with_tier(union_top_and_tail(spark, data_dir).drop("in_pool"))


def format_ranking_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player's ranking note with the positional rank and projected points it is built from."""
    with_notes = prices.with_ranking_note(
        rankings.rank_players(load_player_values(Feeds(spark, data_dir)))
    )
    return with_notes.select("sleeper_id", "pos_rank", "proj_pts", "ranking_note")
