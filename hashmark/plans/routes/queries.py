"""Route queries over the feeds in a data directory, for the default seasons."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.relational import decimals_to_doubles
from hashmark.plans.routes import comparison, estimate, weekly
from hashmark.plans.routes.inputs import load_game_routes, load_player_weeks, load_yprr
from hashmark.settings import ROUTE_SEASONS
from hashmark.sources.feeds import Feeds


def team_dropbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's dropbacks per game."""
    return estimate.count_game_dropbacks(Feeds(spark, data_dir).plays(ROUTE_SEASONS))


def routes_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each receiver's routes per season and team."""
    return estimate.aggregate_season_routes(load_game_routes(Feeds(spark, data_dir)))


def receiving_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's targets and receiving yards per season."""
    return estimate.aggregate_season_production(
        Feeds(spark, data_dir).weekly_stats(ROUTE_SEASONS)
    )


def weekly_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated routes per player and week, with that week's corrected targets and yards."""
    return decimals_to_doubles(load_player_weeks(Feeds(spark, data_dir)))


def yprr_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route efficiency, attributing a traded player's yards only to the team they were gained with."""
    return decimals_to_doubles(
        weekly.aggregate_by_team(load_player_weeks(Feeds(spark, data_dir)))
    )


def rolling_yprr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling four-week and career-to-date route efficiency."""
    return decimals_to_doubles(
        weekly.compute_rolling_yprr(load_player_weeks(Feeds(spark, data_dir)))
    )


def yprr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank route efficiency within each season and position."""
    return comparison.compute_percentiles(load_yprr(Feeds(spark, data_dir)))


def yprr_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year correlations of route efficiency and target rate."""
    return comparison.compute_stability(
        weekly.aggregate_player_seasons(load_player_weeks(Feeds(spark, data_dir)))
    )


def shrunk_yprr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink route efficiency toward the position mean, using the prior strength that best predicts the next season."""
    player_seasons = weekly.aggregate_player_seasons(
        load_player_weeks(Feeds(spark, data_dir))
    )
    return decimals_to_doubles(comparison.shrink_to_position_mean(player_seasons))


def yprr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player-season's route efficiency with a 90% bootstrap confidence interval."""
    return comparison.bootstrap_confidence_intervals(
        load_player_weeks(Feeds(spark, data_dir))
    )
