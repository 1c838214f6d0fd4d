"""Valuation queries over a directory of feeds, using the default league's rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hashmark.plans.identity.resolution import resolve_ids
from hashmark.plans.routes.inputs import load_player_weeks
from hashmark.plans.valuation import hindsight, prices, rankings
from hashmark.plans.valuation.inputs import (
    load_auction_values,
    load_scored_projections,
    load_player_values,
)
from hashmark.plans.weekly.points import rank_season_finishes, aggregate_regular_seasons
from hashmark.settings import CURRENT_SEASON
from hashmark.sources.feeds import Feeds


def projection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored season projections with player details, sorted by projected points descending."""
    scored = load_scored_projections(Feeds(spark, data_dir))
    table = scored.select(
        "sleeper_id", "gsis_id", "name", "position", "team", "age", "proj_pts"
    )
    return table.orderBy(desc("proj_pts"), "sleeper_id")


def age_adjusted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each projection by the age curve for the player's position."""
    adjusted = rankings.adjust_for_age(load_scored_projections(Feeds(spark, data_dir)))
    return adjusted.select(
        "sleeper_id", "position", "age", "proj_pts", "age_multiplier", "dyn_val"
    )


def replacement_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's replacement level: the value of the lowest-ranked player within league demand."""
    return rankings.summarize_position_pools(age_adjusted_values(spark, data_dir))


def value_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All projected players ranked by value over replacement, overall and by position."""
    ranked = rankings.rank_players(load_player_values(Feeds(spark, data_dir)))
    return ranked.select(
        "sleeper_id",
        "position",
        "proj_pts",
        "dyn_val",
        "vor",
        "vor_adj",
        "rank",
        "pos_rank",
    )


def auction_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the budget to the top players in proportion to their value. All other players are priced at 1."""
    priced = prices.price_players(
        rankings.rank_players(
            load_player_values(Feeds(spark, data_dir)), by_position=False
        )
    )
    return priced.select(
        "sleeper_id", "position", "rank", "vor_adj", "base_price", "auction_value"
    )


def tier_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize player counts and auction spend by position and tier, with subtotals."""
    return prices.summarize_tiers(
        prices.price_players(load_player_values(Feeds(spark, data_dir)))
    )


def draft_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's auction price with last season's points and route efficiency."""
    feeds = Feeds(spark, data_dir)
    last_finishes = rank_season_finishes(
        aggregate_regular_seasons(feeds.weekly_stats(CURRENT_SEASON))
    )
    last_weeks = load_player_weeks(feeds, [CURRENT_SEASON])
    return hindsight.build_draft_board(
        load_auction_values(feeds), last_finishes, last_weeks
    )


def earned_auction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute auction prices for every past season from actual points."""
    return hindsight.compute_earned_prices(
        aggregate_regular_seasons(Feeds(spark, data_dir).weekly_stats())
    )


def projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate past projections against actual points."""
    feeds = Feeds(spark, data_dir)
    projected = resolve_ids(
        load_scored_projections(feeds, seasons=None), feeds.registry()
    )
    return hindsight.compute_projection_errors(
        projected, aggregate_regular_seasons(feeds.weekly_stats())
    )


def observed_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed season-over-season change in scoring for each band of the configured age curve."""
    feeds = Feeds(spark, data_dir)
    return hindsight.compute_retention_by_age(
        aggregate_regular_seasons(feeds.weekly_stats()), feeds.registry()
    )
