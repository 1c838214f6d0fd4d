"""Play-by-play queries over the feeds in a data directory, for all seasons."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.plays import drives, players, teams
from hashmark.sources.feeds import Feeds


def team_dropback_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each play, compute the offense's dropback rate over its previous 100 plays."""
    return teams.dropback_trend(Feeds(spark, data_dir).plays())


def dropback_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passing volume and efficiency by season, team and down, with all subtotals."""
    return teams.dropback_splits(Feeds(spark, data_dir).plays())


def opponent_adjusted_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted passing offense and defense ratings per team and season."""
    return teams.opponent_adjusted_passing(Feeds(spark, data_dir).plays())


def top_passer_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passer's three most targeted receivers per season."""
    return players.get_top_targets(Feeds(spark, data_dir).plays())


def red_zone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of the team's red zone opportunities."""
    return players.compute_red_zone_usage(Feeds(spark, data_dir).plays())


def expected_touchdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's actual touchdowns with those expected from opportunity type and field position."""
    return players.expected_touchdowns(Feeds(spark, data_dir).plays())


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each drive's play counts, yards and outcome."""
    return drives.summarize_drives(Feeds(spark, data_dir).plays())


def drive_touchdown_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a drive ends in a touchdown, by down and field zone."""
    return drives.compute_touchdown_probabilities(Feeds(spark, data_dir).plays())
