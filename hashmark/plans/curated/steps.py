"""Intermediate steps of the curated tables, for tracing the lineage of a row or value."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.joins import skew_safe_left_join
from hashmark.operators.relational import drop_columns_with_suffix, union_by_name
from hashmark.plans.curated.tables import DUPLICATE_SUFFIX, player_stats
from hashmark.plans.selection import STAT_LINE_KEY, filter_by_position
from hashmark.sources.feeds import Feeds
from hashmark.sources.schemas import TRACKING_FEEDS


def filter_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the registry to skill-position players."""
    return filter_by_position(Feeds(spark, data_dir).registry())


def join_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the full registry to the id map, keeping both versions of shared columns."""
    feeds = Feeds(spark, data_dir)
    return skew_safe_left_join(
        feeds.registry(), feeds.platform_ids(), "gsis_id", DUPLICATE_SUFFIX
    )


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the full registry to the id map, keeping only the registry's version of shared columns."""
    return drop_columns_with_suffix(join_player_ids(spark, data_dir), DUPLICATE_SUFFIX)


def union_mixed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three tracking feeds across all seasons and positions."""
    feeds = Feeds(spark, data_dir)
    return union_by_name(feeds.tracking(feed_type) for feed_type in TRACKING_FEEDS)


def rank_weekly_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly positional rank of every skill-position stat line in the feed, across all seasons."""
    ranked = player_stats(Feeds(spark, data_dir).weekly_stats())
    return ranked.select(
        *STAT_LINE_KEY, "position", "fantasy_points_ppr", "weekly_positional_rank"
    )
