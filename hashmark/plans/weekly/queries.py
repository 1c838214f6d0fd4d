"""Weekly player queries across all seasons in a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.weekly import points, ranks, usage
from hashmark.sources.feeds import Feeds


def weekly_league_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each weekly stat line using the league's rules."""
    scored_df = points.score_latest_lines(Feeds(spark, data_dir).weekly_stats())
    return scored_df.selectExpr("* EXCEPT (tenths)", "tenths / 10 AS league_points")


def season_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players' regular seasons within each position, with weekly consistency metrics."""
    return points.rank_season_finishes(
        points.aggregate_regular_seasons(Feeds(spark, data_dir).weekly_stats())
    )


def defense_points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank defenses by points allowed to each position."""
    return points.compute_points_allowed(
        points.score_latest_lines(Feeds(spark, data_dir).weekly_stats())
    )


def teammate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between a quarterback's weekly points and each teammate's."""
    return points.compute_teammate_correlations(
        points.score_latest_lines(Feeds(spark, data_dir).weekly_stats())
    )


def top_finish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive weeks in the top quartile of a position."""
    return ranks.find_top_finish_streaks(Feeds(spark, data_dir).weekly_stats())


def correction_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores and ranks that changed between first publication and the latest corrections."""
    return ranks.find_correction_changes(Feeds(spark, data_dir).weekly_stats())


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of weekly scores per season and position."""
    return ranks.estimate_score_quantiles(Feeds(spark, data_dir).weekly_stats())


def target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's weekly share of the team's targets and air yards."""
    return usage.compute_target_shares(Feeds(spark, data_dir).weekly_stats())


def snap_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly snap share with the average of the player's previous three appearances that season."""
    return usage.compute_snap_share_trend(Feeds(spark, data_dir).snaps())


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's team history, including trades and returns to former teams."""
    return usage.build_team_stints(Feeds(spark, data_dir).snaps())


def tracking_receiving_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receiver tracking metrics into target-weighted season averages."""
    return usage.aggregate_tracking_seasons(
        Feeds(spark, data_dir).tracking("receiving")
    )


def points_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual minus expected points per player and season."""
    feeds = Feeds(spark, data_dir)
    return usage.points_over_expected(feeds.weekly_stats(), feeds.opportunity())
