"""Player identity queries over the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.identity import audits, resolution
from hashmark.sources.feeds import Feeds
from hashmark.sources.schemas import OPPORTUNITY


def id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each snap-feed player id to one canonical id."""
    return resolution.build_crosswalk(Feeds(spark, data_dir).registry())


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry's first canonical id for each normalized name and position."""
    return resolution.build_name_lookup(Feeds(spark, data_dir).registry())


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and resolution method for every skill-position directory entry."""
    feeds = Feeds(spark, data_dir)
    resolved = resolution.resolve_ids(
        resolution.select_directory_players(feeds.directory()), feeds.registry()
    )
    return resolved.select("sleeper_id", "name", "position", "gsis_id", "method")


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directory entries that resolve to the same canonical id."""
    return audits.find_id_collisions(resolve_player_ids(spark, data_dir))


def fuzzy_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy name matches in the registry for entries that fell back to a synthetic id."""
    return audits.find_fuzzy_name_candidates(
        resolve_player_ids(spark, data_dir), Feeds(spark, data_dir).registry()
    )


def unmatched_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player ids that appear in the game feeds but not in the registry."""
    feeds = Feeds(spark, data_dir)
    return audits.find_unmatched_ids(
        feeds.plays(),
        feeds.weekly_stats(),
        feeds.read(OPPORTUNITY),
        feeds.snaps(),
        feeds.registry(),
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked ids from all source systems into one cluster per person."""
    feeds = Feeds(spark, data_dir)
    return audits.cluster_ids(
        [feeds.registry(), feeds.platform_ids(), feeds.directory()]
    )


def id_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id mappings that assign one person's snap-feed id to another person."""
    feeds = Feeds(spark, data_dir)
    return audits.find_id_map_conflicts(feeds.registry(), feeds.platform_ids())
