"""Source steps for the default jobs. Each reads a validated feed, filtered to the seasons those jobs use."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.settings import CURRENT_SEASON, ROUTE_SEASONS
from hashmark.sources.documents import flatten_directory
from hashmark.sources.feeds import Feeds


def scan_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player registry for all positions."""
    return Feeds(spark, data_dir).registry()


def scan_ids_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID map from its primary source, falling back to CSV if that is unreadable or invalid."""
    return Feeds(spark, data_dir).platform_ids()


def scan_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read weekly stats for ``ROUTE_SEASONS``."""
    return Feeds(spark, data_dir).weekly_stats(ROUTE_SEASONS)


def scan_snap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read snap counts for ``ROUTE_SEASONS``."""
    return Feeds(spark, data_dir).snaps(ROUTE_SEASONS)


def scan_nextgen_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read receiver tracking data for the current season."""
    return Feeds(spark, data_dir).tracking("receiving", CURRENT_SEASON)


def scan_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest opportunity model's output for the current season."""
    return Feeds(spark, data_dir).opportunity(CURRENT_SEASON)


def scan_play_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play-by-play columns needed for route estimation."""
    plays_df = Feeds(spark, data_dir).plays(ROUTE_SEASONS)
    return plays_df.select(
        "season", "week", "game_id", "posteam", "pass_attempt", "sack"
    )


def scan_player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the player directory and flatten its nested columns."""
    return flatten_directory(Feeds(spark, data_dir).directory())
